"""Spelling variants: frequent words that differ by one letter, found through a trie.

Words are walked through the trie of all words by joins with a table of its edges.
A state holds a word's letters still to come and the node it has reached.  One
edit takes it to another node: a letter passed over, replaced, or put in.  From then
on, round by round, each next letter must have an edge, until the word has ended
at the end of another one.  All words take each step at once, so there are as many
rounds as letters can follow an edit, and most states end after a few.

Close to the root, nodes have many edges and nearly every word passes.  So the
edit is only made in the second half of a word, and all words stand in the trie a
second time in reverse, which covers the first half.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.spans import LOWER, blocks, hash_spans, text_bytes, word_spans
from batchgate.llm.tables import map_batches, saved

_LETTERS = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ\xc3", np.uint8))


def letter_runs(data: np.ndarray, at: np.ndarray):
    """Runs of ASCII letters and U+00C0 to U+00FF, which are the two-byte characters that start with 0xC3."""
    marks = data.copy()
    marks[1:][data[:-1] == 0xC3] = 0xC3
    return word_spans(marks, at, _LETTERS)


def word_counts(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """How often (n) each lower-cased word of enough letters occurs in all texts, if often enough."""
    def count(batches):
        for batch in batches:
            for part in blocks(batch, "text", 4 << 20):
                data, at = text_bytes(part.column("text"))
                spans = letter_runs(data, at)
                long = np.flatnonzero(spans.end - spans.start >= letters)
                _, first, n = np.unique(hash_spans(data, spans)[long], return_index=True, return_counts=True)
                low = LOWER[data].tobytes()
                words = [low[spans.start[i]:spans.end[i]].decode() for i in long[first]]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    return (map_batches(docs.select("text"), count, "word string, n long").where(F.length("word") >= letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


#: Up to this number, states are sent to all tasks; more of them would fill the memory of the driver.
FEW = 100_000
#: Follows every word in the trie.
_END = "\0"


def _letter(place: int) -> F.Column:
    return F.substring("rest", place, 1)


def _after(place: int) -> F.Column:
    return F.substring("rest", place, 1 << 30)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, near) of words that differ by one inserted, deleted or replaced character."""
    both = words.select("word", F.explode(F.array(F.struct(F.lit(0).alias("way"), F.col("word").alias("letters")),
                                                  F.struct(F.lit(1).alias("way"), F.reverse("word").alias("letters")))).alias("w")
                        ).select("word", "w.way", F.concat("w.letters", F.lit(_END)).alias("letters"))

    def node(upto: F.Column) -> F.Column:
        return F.xxhash64("way", F.substring(F.col("letters"), F.lit(1), upto))

    length = F.length("letters")
    steps = both.withColumn("at", F.explode(F.sequence(F.lit(1), length))).select(
        node(F.col("at") - 1).alias("node"), F.substring(F.col("letters"), F.col("at"), F.lit(1)).alias("letter"),
        node(F.col("at")).alias("child")).distinct()
    # An edge also tells which letters follow it, so that a state is only made where its next letter goes on.
    onward = steps.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set("letter"), "").alias("next"))
    edges = saved(steps.join(onward, "child", "left").withColumn("next", F.coalesce("next", F.lit(""))), "trie")
    joined_by_key = edges.hint("merge")
    places = both.withColumn("at", F.explode(F.sequence(F.floor((length - 1) / 2).cast("int"), length - 1))).select(
        "word", node(F.col("at")).alias("node"), F.substring(F.col("letters"), F.col("at") + 1, length).alias("rest"))
    first, second = _letter(1), _letter(2)
    # Of a run of one letter, only the last is passed over, and more of it only put in behind: other places give the same.
    passed = places.where((first != _END) & (first != second)).select("word", "node", _after(2).alias("rest"))
    replaced = F.when((first != _END) & F.contains("next", second), _after(2))
    added = F.when(F.contains("next", first), F.col("rest"))
    turned = (places.join(joined_by_key, "node").where((F.col("letter") != first) & (F.col("letter") != _END))
              .where(replaced.isNotNull() | added.isNotNull())
              .select("word", F.col("child").alias("node"), F.explode(F.array_compact(F.array(replaced, added))).alias("rest")))
    rounds = [saved(passed.unionByName(turned), "states")]
    while n := (going := rounds[-1].where("rest <> ''")).count():
        rounds.append(saved(going.withColumn("letter", first).join(edges if n <= FEW else joined_by_key, ["node", "letter"])
                            .where((second == "") | F.contains("next", second))
                            .select("word", F.col("child").alias("node"), _after(2).alias("rest")), "states"))
    ended = reduce(DataFrame.unionByName, (states.where("rest = ''").select("word", "node") for states in rounds))
    return ended.join(both.select(node(length).alias("node"), F.col("word").alias("near")), "node").select("word", "near").distinct()


def spelling_forms(words: DataFrame, share: int = 2) -> DataFrame:
    """Per word (word, n): n_near, its form with form_n, and the root of its chain of forms.

    The form is the most frequent near word, ties going to the first in code-point
    order, if it is at least `share` times as frequent as the word.  So frequencies
    rise along forms, and chains end.  A word without a form is its own root.
    """
    # Compressed tables look small enough to be sent to all tasks when their rows no longer are.
    words = saved(words.select("word", "n"), "words").hint("merge")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    has_form = -F.col("best.col1") >= share * F.col("n")
    forms = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.col1")).alias("form_n")), "forms").hint("merge")
    # Each round doubles how far every word has followed its forms.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = saved(roots, "roots").hint("merge")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(onward, "root", "left")
        if joined.where("further is not null").isEmpty():
            break
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Forms and roots of the frequent words of all texts (column text; null has no words)."""
    return spelling_forms(word_counts(docs))

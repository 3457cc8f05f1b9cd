"""The backoff model against a plain one that keeps all counts in dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchgate.llm import backoff_model
from batchgate.llm.backoff_model import discounts, score_texts


def tokens(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</s>"]


class PlainModel:
    def __init__(self, texts: list[list[str]], order: int):
        self.counts = [Counter() for _ in range(order)]
        for text in texts:
            padded = ["<s>"] * (order - 1) + text
            for i in range(order - 1, len(padded)):
                for n in range(1, order + 1):
                    self.counts[n - 1][tuple(padded[i - n + 1:i + 1])] += 1
        self.total, self.discount, self.after = sum(self.counts[0].values()), [], defaultdict(list)
        for counts in self.counts:
            times = Counter(counts.values())
            self.discount.append(discounts(np.array([times[r] for r in range(1, 7)])))
            for gram in counts:
                self.after[gram[:-1]].append(gram[-1])

    def probability(self, word: str, context: tuple[str, ...]) -> float:
        if not context:
            return (self.counts[0][word,] + 0.1) / (self.total + 0.1 * (len(self.counts[0]) + 1))
        n, seen = len(context), self.after.get(context)
        if not seen:
            return self.probability(word, context[1:])
        count = {w: self.counts[n][(*context, w)] for w in seen}
        kept = {w: c * self.discount[n][min(c, 6)] for w, c in count.items()}
        whole = sum(count.values())
        whole += math.isclose(whole, sum(kept.values()), rel_tol=1e-9)
        if word in count:
            return kept[word] / whole
        lower = sum(self.probability(w, context[1:]) for w in seen)
        return (1 - sum(kept.values()) / whole) / (1 - lower) * self.probability(word, context[1:])


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Texts made up for the test, with repeated phrases, a repeated text, and null, blank and unknown words."""
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "né", "Ri") for b in ("ba", "do", "fi", "gu", "x1")]
    phrases = [[rng.choice(words) for _ in range(4)] for _ in range(30)]
    rows = [" ".join(w for _ in range(rng.randrange(12)) for w in rng.choice(phrases)) for _ in range(150)]
    return [(i, t) for i, t in enumerate([*rows, None, "", " \n\t", "new words only", rows[3], "kaba " * 3000])] + [(None, "kaba"), (7, "lodo")]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_model(spark, texts, order):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string").repartition(5)
    learn = F.col("doc_id") % 4 != 0
    model = PlainModel([tokens(t) for i, t in texts if i is not None and i % 4], order)
    got = score_texts(docs, learn, order).collect()
    want = []
    for i, text in texts:
        padded = ["<s>"] * (order - 1) + tokens(text)
        at = range(order - 1, len(padded))
        want.append((-1 if i is None else i, len(at), sum((padded[k],) in model.counts[0] for k in at), model.total,
                     round(sum(math.log10(model.probability(padded[k], ())) for k in at), 6),
                     round(sum(math.log10(model.probability(padded[k], tuple(padded[k - order + 1:k]))) for k in at), 6)))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
                  for r in got) == sorted(want)


def test_probabilities_after_a_context_add_up_to_one(texts):
    model = PlainModel([tokens(t) for _, t in texts], 3)
    known = [w for w, in model.counts[0]]
    for context in [("kaba",), ("kaba", "kaba"), ("<s>", "<s>"), ("new", "words")]:
        unknown = model.probability("never seen", context)
        assert math.isclose(sum(model.probability(w, context) for w in known) + unknown, 1)


def test_no_texts_and_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(none, F.lit(True)).count() == 0
    [r] = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(None).cast("boolean")).collect()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == (3, 0, 0, 0, 0)


def test_small_cells_give_the_same(spark, texts, monkeypatch):
    """Many small blocks and cells exchange the same totals as one of each."""
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    one = {(r.doc_id, r.n_tokens): round(r.score, 6) for r in score_texts(docs.coalesce(1), F.lit(True)).collect()}
    monkeypatch.setattr(backoff_model, "BLOCK", 500)
    assert {(r.doc_id, r.n_tokens): round(r.score, 6) for r in score_texts(docs, F.lit(True)).collect()} == one

"""Language of texts, by fusing independent pieces of evidence in Bayes' way.

The log odds of a language are the sum of: the text's likelihood under character
trigrams of the language; what the declared language of the markup and the suffix of
the address tell, as learned from counts; and a prior for the host.  The prior of a
host is smoothed towards that of its domain, and this towards that of all texts, in
proportion to how few texts they have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.spans import LOWER, blocks, text_bytes
from batchgate.llm.tables import map_batches, saved

#: Texts of each language that trigrams are counted in, on average; of a rarer language, all.
SAMPLE = 4_000
BUCKETS = 1 << 15
#: Texts that a host or domain must have to outweigh what lies above it.
STRENGTH = 20.0
#: Trigrams of one text overlap and repeat; they count as this many independent ones at most.
WEIGHT = 200.0


def _trigrams(data: np.ndarray) -> np.ndarray:
    low = LOWER[data].astype(np.uint32)
    return ((low[:-2] * 0x9E3779B1 + low[1:-1] * 0x85EBCA77 + low[2:] * 0xC2B2AE3D) >> 13) & (BUCKETS - 1)


@dataclass
class TrigramModel:
    languages: list[str]
    #: Log likelihood of each bucket, by language.
    table: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        data, at = text_bytes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        grams = _trigrams(data) if len(data) > 2 else np.zeros(0, np.uint32)
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if b - a > 2:
                counts = np.bincount(grams[a:b - 2], minlength=BUCKETS) if b - a > BUCKETS else None
                total = counts @ self.table if counts is not None else self.table[grams[a:b - 2]].sum(axis=0)
                out[i] = total * min(1.0, WEIGHT / (b - a - 2))
        return out


def train_trigrams(texts: DataFrame) -> TrigramModel:
    """Count trigrams by language in (id, text, lang), with a bounded sample of each language."""
    known = texts.where("id is not null and text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    rows = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id"), "size") < SAMPLE).select("lang", "text")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.as_py() else np.zeros(0, np.uint8)
                if len(data) > 2:
                    totals[lang] = totals.get(lang, 0) + np.bincount(_trigrams(data), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(
            [t.tolist() for t in totals.values()], pa.list_(pa.int64()))], ["lang", "counts"])

    sums = (map_batches(rows, count, "lang string, counts array<long>").select("lang", F.posexplode("counts"))
            .groupBy("lang", "pos").agg(F.sum("col").alias("n")).where("n > 0").toPandas())
    languages = sorted(sums["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = sums[sums["lang"] == lang]
        table[own["pos"], k] += own["n"]
    return TrigramModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _evidence(scored: DataFrame, by: Column, name: str, n: int) -> DataFrame:
    """Log likelihood ratio of each value for each language, from expected counts, smoothed."""
    langs = range(n)
    sums = scored.where(by.isNotNull()).groupBy(by.alias(name)).agg(*(F.sum(F.col("share")[k]).alias(f"s{k}") for k in langs))
    total = scored.agg(*(F.sum(F.col("share")[k]).alias(f"t{k}") for k in langs))
    values = F.array(*(F.log((F.col(f"s{k}") + 1) / (F.col(f"t{k}") + 10)) for k in langs))
    return sums.join(F.broadcast(total)).select(name, values.alias(f"{name}_evidence"))


def identify_languages(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """The rows of texts with `language` and `confidence`, from text, markup, suffix and host.

    `texts` has text, markup (declared language), suffix (of the address), host and
    domain; any may be null, and then tells nothing.  A row without any evidence gets
    the language that is most common.  Repeated rows get equal results.
    """
    n = len(model.languages)
    kept = [c for c in texts.columns if c != "text"]

    def likely(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                found = model.likelihoods(part.column("text"))
                share = np.exp(found - found.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(list(found)), pa.array(list(share))],
                                                 [*kept, "likelihood", "share"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*kept).schema)
    scored = saved(map_batches(texts.select(*kept, "text"), likely, f"{schema}, likelihood array<double>, share array<double>"),
                   "likelihoods")
    langs = range(n)
    sums = [F.sum(F.col("share")[k]).alias(f"s{k}") for k in langs]
    everywhere = scored.agg(*((F.coalesce(F.sum(F.col("share")[k]), F.lit(0.0)) + 1).alias(f"s{k}") for k in langs))

    def prior(counts: DataFrame, above: DataFrame, on: list[str]) -> DataFrame:
        """Counts with those above them added at the weight of STRENGTH texts."""
        upper = above.select(*on, *(F.col(f"s{k}").alias(f"u{k}") for k in langs))
        joined = counts.join(upper, on) if on else counts.join(F.broadcast(upper))
        weight = F.lit(STRENGTH) / sum(F.col(f"u{k}") for k in langs)
        return joined.select(*counts.columns[:len(counts.columns) - n], *((F.col(f"s{k}") + F.col(f"u{k}") * weight).alias(f"s{k}") for k in langs))

    domains = prior(scored.where("domain is not null").groupBy("domain").agg(*sums), everywhere, [])
    hosts = prior(scored.where("host is not null and domain is not null").groupBy("domain", "host").agg(*sums), domains, ["domain"])
    whole = sum(F.col(f"s{k}") for k in langs)
    hosts = hosts.select("domain", "host", F.array(*(F.log(F.col(f"s{k}") / whole) for k in langs)).alias("host_evidence"))
    general = everywhere.select(F.array(*(F.log(F.col(f"s{k}") / whole) for k in langs)).alias("general"))
    markup, suffix = (_evidence(scored, F.col(c), c, n) for c in ("markup", "suffix"))
    joined = (scored.join(hosts, ["domain", "host"], "left").join(markup, "markup", "left").join(suffix, "suffix", "left")
              .join(F.broadcast(general)))
    total = F.array(*(F.col("likelihood")[k] + F.coalesce(F.col("host_evidence")[k], F.col("general")[k])
                      + F.coalesce(F.col("markup_evidence")[k], F.lit(0.0)) + F.coalesce(F.col("suffix_evidence")[k], F.lit(0.0))
                      for k in langs))
    best = F.array_max("total")
    names = F.array(*map(F.lit, model.languages))
    return joined.withColumn("total", total).select(
        *kept, names[(F.array_position("total", best) - 1).cast("int")].alias("language"),
        (1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - best))).alias("confidence"))

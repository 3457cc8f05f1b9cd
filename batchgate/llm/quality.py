"""A text quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: negatives aren't labelled, so their risk is estimated
as the risk of calling unlabelled texts positive less the part that positives cause,
which the class prior gives.  That estimate is unbiased but can fall below zero when
the model overfits; then only this part is corrected (the non-negative risk).
The model is a sum over features of a weight for the feature's bin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.spans import WORD, BLANK, blocks, hash_spans, text_bytes, word_spans
from batchgate.llm.tables import map_batches

#: Rows that the model is fitted on at most: of positives, and of unlabelled texts.
SAMPLE = 8_000
BINS = 24

_CODES = np.arange(256)
_KIND = np.select(
    [(_CODES >= 97) & (_CODES <= 122), (_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57), _CODES == 10,
     BLANK, np.isin(_CODES, [44, 46, 39, 34, 58, 59, 63, 40, 41, 45]), _CODES == 33, _CODES == 124, _CODES >= 128],
    np.arange(9), 9)
N_FEATURES = 10 + 5


def features(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters, and how long, varied and repetitive the words are."""
    data, at = text_bytes(texts)
    kinds = _KIND[data].astype(np.uint8)
    spans = word_spans(data, at, ~BLANK)
    hashes, size = hash_spans(data, spans), spans.end - spans.start
    plain = np.diff(word_spans(data, at, WORD).first)
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for i, row in enumerate(out):
        words = hashes[spans.first[i]:spans.first[i + 1]]
        if len(words):
            row[:10] = np.bincount(kinds[at[i]:at[i + 1]], minlength=10) / (at[i + 1] - at[i])
            row[10:] = (np.log1p(len(words)), size[spans.first[i]:spans.first[i + 1]].mean(),
                        len(np.unique(words)) / len(words) ** 0.9, (words[1:] == words[:-1]).mean() if len(words) > 1 else 0,
                        plain[i] / len(words))
    return out


@dataclass
class QualityModel:
    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def bins(self, found: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, "right") + i * BINS for i, (e, f) in enumerate(zip(self.edges, found.T))], 1)

    def score(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[self.bins(found)].sum(axis=1) + self.bias)))


def fit_model(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600) -> QualityModel:
    """Minimise the non-negative risk by gradient steps, over features of both kinds of texts."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((N_FEATURES, BINS - 1)), np.zeros(N_FEATURES * BINS), np.log(prior / (1 - prior)))
    edges = np.quantile(np.concatenate([positive, unlabelled]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    model = QualityModel(edges, np.zeros(N_FEATURES * BINS), float(np.log(prior / (1 - prior))))
    p, u = model.bins(positive), model.bins(unlabelled)
    mean, spread = np.zeros(N_FEATURES * BINS + 1), np.zeros(N_FEATURES * BINS + 1)

    def step(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        by_bin = np.bincount(rows.ravel(), np.repeat(slope, rows.shape[1]), N_FEATURES * BINS)
        return np.append(by_bin, slope.sum())

    for n in range(1, rounds + 1):
        zp, zu = (model.weights[x].sum(axis=1) + model.bias for x in (p, u))
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        of_negatives = step(u, su / len(u)) - prior * step(p, sp / len(p))
        slope = prior * step(p, (sp - 1) / len(p)) + of_negatives if negative >= 0 else -of_negatives
        slope[:-1] += 1e-4 * model.weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** n)) / (np.sqrt(spread / (1 - 0.99 ** n)) + 1e-8)
        model.weights, model.bias = model.weights - move[:-1], model.bias - move[-1]
    return model


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on (doc_id, text) and labels (doc_id, quality), both possibly large.

    At most SAMPLE positives and SAMPLE unlabelled texts are used, those whose doc_id
    hashes lowest.  The class prior is the share of quality 1 among the labels.
    """
    labels = labels.where("doc_id is not null and quality is not null")
    prior = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    prior = min(0.99, max(0.01, 0.5 if prior is None else prior))

    def lowest(ids: DataFrame) -> DataFrame:
        return ids.select(F.col("doc_id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)

    trusted = labels.where("quality = 1")
    chosen = lowest(trusted).withColumn("positive", F.lit(1)).unionByName(
        lowest(docs.where("doc_id is not null")).withColumn("positive", F.lit(0)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "positive")

    def measure(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("positive"), pa.array(list(features(part.column("text"))))],
                                                 ["positive", "found"])

    found = map_batches(rows, measure, "positive int, found array<float>").toPandas()
    stacked = np.array(found["found"].tolist(), np.float32).reshape(-1, N_FEATURES)
    positive = found["positive"].to_numpy() == 1
    return fit_model(stacked[positive], stacked[~positive], prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of docs (text, ...) with `score`, the chance of quality 1; null and empty texts have one too."""
    kept = [c for c in docs.columns if c != "score"]

    def score(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(model.score(features(part.column("text"))).astype(float))],
                    [*kept, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return map_batches(docs.select(*kept), score, f"{schema}, score double")

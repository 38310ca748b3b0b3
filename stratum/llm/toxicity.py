"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

A text's features are the distinct words in it (ASCII letters in lower case, and all characters
beyond ASCII) and the beginnings of its longer words, which inflected and compound forms share,
hashed to 2 ** 18 places. One weight vector is shared by all grades; ordered
thresholds cut its score into grades: P(grade > k) = sigmoid(score - threshold k). The
expected severity is the sum of these chances, from 0 to the number of grades less one.

The model is fitted on the driver from at most `max_rows` labelled documents, chosen by the hash
of their ids; only their feature lists go there. Scoring covers every document and whole text.
Null and empty texts have no features and get the severity of the thresholds alone. Repeated documents
get the same severity. Without labels no text is severe, so none is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm import spans

PLACES = 1 << 18
BEGINNINGS = (4, 5)  # bytes
TRAINING_ROWS = 10_000
REJECT_FROM = 0.5
_LETTERS = np.arange(256) >= 128
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class OrdinalModel:
    """Shared weights and ascending thresholds."""
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(scores[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct words of all texts in a row, and where each text's start and the last ones end."""
    data, offsets = spans.flat(texts)
    starts, ends = spans.runs(_LETTERS[data], offsets)
    hashes, row = spans.Hasher(data, lower=True), np.searchsorted(offsets, starts, "right") - 1
    parts = [(hashes(starts, ends), row)]
    for size in BEGINNINGS:
        longer = ends - starts > size
        parts.append((hashes(starts[longer], starts[longer] + size) + np.uint64(size), row[longer]))
    place, row = (np.concatenate(x) for x in zip(*parts, strict=True))
    place = (place % np.uint64(PLACES)).astype(np.int64)
    pairs = np.unique(row * PLACES + place)
    return pairs % PLACES, np.searchsorted(pairs, np.arange(len(texts) + 1) * PLACES)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def telling_words(places: np.ndarray, offsets: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """For each place, whether the texts with its words differ in grade from all texts by more than chance.

    grades: 0 to 1. By Chernoff's bound, n texts have a mean grade as far as a from the usual mean b with a chance
    under exp(-n KL(a, b)). That has to be less than one in the number of different words, so that hardly a word
    passes by chance, however many labelled texts there are.
    """
    count = np.bincount(places, minlength=PLACES)
    if not len(places):
        return count > 0
    usual = np.clip(grades.mean(), 1e-6, 1 - 1e-6)
    own = np.clip(np.bincount(places, np.repeat(grades, np.diff(offsets)), PLACES) / np.maximum(count, 1), 1e-9, 1 - 1e-9)
    divergence = own * np.log(own / usual) + (1 - own) * np.log((1 - own) / (1 - usual))
    return count * divergence > np.log(np.count_nonzero(count))


def fit(places: np.ndarray, offsets: np.ndarray, grades: np.ndarray, rounds: int = 300,
        penalty: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood with a squared penalty on the weights, by full-batch Adam steps.

    Words that tell nothing about the grade keep weight 0, so that long texts don't gather noise. grades: 0 to the
    highest grade. Without any, every text gets a severity near 0.
    """
    top = max(int(grades.max()) if len(grades) else 0, 1)
    kept = telling_words(places, offsets, grades / top)[places]
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    used, code = np.unique(places[kept], return_inverse=True)
    row = np.repeat(np.arange(len(grades)), np.diff(offsets))
    over = grades[:, None] > np.arange(top)
    share = np.clip(over.mean(axis=0), 1e-3, 1 - 1e-3) if len(grades) else np.full(top, 1e-3)
    # thresholds are the first one and positive steps, so that they stay ordered
    first = np.log((1 - share) / share)
    values = np.concatenate([np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1 if len(grades) else 1):
        weights, cuts = values[:len(used)], values[len(used):]
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        chance = _sigmoid(_sums(weights[code], offsets)[:, None] - thresholds)
        # chance of the own grade: chance[grade - 1] - chance[grade]
        above = np.concatenate([np.ones((len(grades), 1)), chance, np.zeros((len(grades), 1))], axis=1)
        each = np.arange(len(grades))
        own = np.maximum(above[each, grades] - above[each, grades + 1], 1e-12)
        slope = above * (1 - above) / own[:, None]
        by_cut = np.zeros((len(grades), top + 2))
        by_cut[each, grades] -= slope[each, grades]
        by_cut[each, grades + 1] += slope[each, grades + 1]
        by_cut = by_cut[:, 1:-1] / len(grades)  # of the loss, by score at each threshold
        gradient = np.empty_like(values)
        gradient[:len(used)] = np.bincount(code, by_cut.sum(axis=1)[row], len(used)) + penalty * weights
        by_threshold = -by_cut.sum(axis=0)[::-1].cumsum()[::-1]
        gradient[len(used):] = by_threshold * np.concatenate([[1.0], np.exp(cuts[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(PLACES, np.float32)
    weights[used] = values[:len(used)]
    cuts = values[len(used):]
    return OrdinalModel(weights, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))


def fit_severity(docs: DataFrame, labels: DataFrame, grade: str = "toxic", max_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Model from at most max_rows labelled documents. Rows without a grade don't count."""
    chosen = labels.where(F.col(grade).isNotNull()).select("doc_id", F.col(grade).cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, "text"):
            places, offsets = features(block["text"])
            yield pa.RecordBatch.from_arrays([block["grade"], spans.column_of(places.astype("<i4"), 4 * offsets).cast(
                pa.binary())], ["grade", "places"])

    # at most max_rows small rows are broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = rows.mapInArrow(extract, "grade int, places binary").collect()
    places = np.frombuffer(b"".join(bytes(row["places"]) for row in rows), "<i4")
    offsets = np.concatenate([[0], np.cumsum([len(row["places"]) // 4 for row in rows])]).astype(np.int64)
    return fit(places.astype(np.int64), offsets, np.array([row["grade"] for row in rows], np.int64))


def score_severity(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """The rows with expected_severity."""
    kept = docs.drop("expected_severity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, text):
            places, offsets = features(block[text])
            severity = shared.value.severity(_sums(shared.value.weights[places], offsets))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(severity)],
                                             [*block.schema.names, "expected_severity"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("expected_severity", T.DoubleType())]))


def document_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is to be rejected."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = fit_severity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_severity(docs, model).select(
        "doc_id", "expected_severity", (F.col("expected_severity") >= REJECT_FROM).alias("rejected"))

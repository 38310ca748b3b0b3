"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter n-gram's vector is the product of its
letters' vectors, each rotated by its place in the n-gram; a text's vector is the sum over its
n-grams. The prototype of a language is the sum over its training texts, each of the same
weight, and a text gets the language whose prototype has the largest cosine with it.

Text is lower-cased. An n-gram is a letter with its two neighbours, and whatever is not a letter
counts as a space there. Texts without letters (null and empty ones too) get the language `und`
and score 0. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import spans

UNKNOWN = "und"
DIMENSIONS = 1024
_TABLE = 1 << 23  # largest range of codes that is numbered by a table
_CELLS = 1 << 22  # counts held at a time
_GRAMS = 4096     # n-gram vectors held at a time


@lru_cache(maxsize=20_000)
def letter_vector(point: int) -> np.ndarray:
    """The letter's random vector: the code point seeds it, so every process has the same."""
    return np.random.default_rng(point).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _number(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and each code's place among them. Codes are below size."""
    if size > _TABLE:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[codes] = True
    return np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[codes]


class Grams:
    """All letter n-grams of a column of texts: which text each belongs to, and their vectors."""

    def __init__(self, texts: pa.Array):
        _, points, offsets = spans.code_points(pc.utf8_lower(texts))
        points = np.insert(points, offsets, 32)  # neighbours never lie in another text
        at = np.flatnonzero(spans.kinds(points) == spans.LETTER)
        self.text = np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)[at]
        self.per_text = np.bincount(self.text, minlength=len(texts))
        alphabet, letters = _number(points[at], 0x110000)
        codes = np.zeros(len(points), np.int64)  # 0 is the space
        codes[at] = letters + 1
        self._size = len(alphabet) + 1
        grams = (codes[at - 1] * self._size + codes[at]) * self._size + codes[at + 1]
        self._grams, self._code = _number(grams, self._size ** 3)
        self._letters = np.stack([letter_vector(int(point)) for point in (32, *alphabet)])

    def _vectors(self, grams: np.ndarray) -> np.ndarray:
        first, middle, last = grams // self._size ** 2, grams // self._size % self._size, grams % self._size
        return (self._letters[first] * np.roll(self._letters, 1, axis=1)[middle]
                * np.roll(self._letters, 2, axis=1)[last]).astype(np.float32)

    def bundle(self, group: np.ndarray, groups: int, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum of n-gram vectors for each group. group: that of every n-gram, in ascending order."""
        out = np.zeros((groups, DIMENSIONS), np.float32)
        step = max(_CELLS // max(len(self._grams), 1), 1)
        for low in range(0, groups, step):
            high = min(low + step, groups)
            part = slice(*np.searchsorted(group, [low, high]))
            counts = np.bincount((group[part] - low) * len(self._grams) + self._code[part],
                                 None if weights is None else weights[part], (high - low) * len(self._grams))
            counts = counts.reshape(high - low, -1).astype(np.float32)
            for start in range(0, len(self._grams), _GRAMS):
                out[low:high] += counts[:, start:start + _GRAMS] @ self._vectors(self._grams[start:start + _GRAMS])
        return out

    def text_vectors(self) -> np.ndarray:
        """One vector of length 1 per text; zeros for a text without letters."""
        out = self.bundle(self.text, len(self.per_text))
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language, from all rows with a language.

    Each task adds up its rows to one vector per language; only these sums are shuffled.
    """
    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block in spans.blocks(batches, "text"):
            column = block["lang"].dictionary_encode()
            order = pc.sort_indices(column.indices)
            languages, block = column.dictionary.to_pylist(), block.take(order)
            grams = Grams(block["text"])
            group = column.indices.take(order).to_numpy()[grams.text]
            vectors = grams.bundle(group, len(languages), 1 / grams.per_text[grams.text])
            for language, vector in zip(languages, vectors, strict=True):
                sums[language] = sums.get(language, 0) + vector.astype(np.float64)
        rows = [(language, i, float(x)) for language, vector in sums.items() for i, x in enumerate(vector)]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["lang", "place", "value"]).astype(
            {"lang": object, "place": "int32", "value": float}), preserve_index=False, schema=pa.schema(
            [("lang", pa.string()), ("place", pa.int32()), ("value", pa.float64())]))

    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sums = rows.mapInArrow(bundle, "lang string, place int, value double").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("vector"))
    vectors = {row["lang"]: np.array(row["vector"], np.float32) for row in sums.collect()}
    return {language: vector / (np.linalg.norm(vector) or 1) for language, vector in sorted(vectors.items())}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """The rows with lang_pred and score, the cosine with that language's prototype (0 to 1)."""
    languages = [UNKNOWN, *prototypes]
    matrix = np.stack(list(prototypes.values())) if prototypes else np.zeros((0, DIMENSIONS), np.float32)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, text):
            grams = Grams(block[text])
            known = (grams.per_text > 0) & (len(prototypes) > 0)
            cosines = grams.text_vectors() @ matrix.T if len(prototypes) else np.zeros((len(block), 1))
            best = np.where(known, cosines.argmax(axis=1) + 1, 0)
            scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
            yield pa.RecordBatch.from_arrays([*block.columns, pc.take(pa.array(languages), pa.array(best)),
                                              pa.array(scores)], [*block.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    prototypes = learn_prototypes(docs.where(~F.col("held_out")))
    return predict_language(docs.select("doc_id", "held_out", "text"), prototypes).drop("text")

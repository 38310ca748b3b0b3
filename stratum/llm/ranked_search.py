"""Ranked word search over a stored index: the best documents of each query, with exact integer scores.

The index has one row per segment, a run of documents with about SEGMENT_BYTES of text. A row holds, for
every term of the segment, its posting list: the documents with the term and how often it occurs there.
Terms are runs of ASCII letters and digits and of characters outside ASCII; ASCII capitals count as small
letters. They are kept as 64-bit hashes.

A search reads the index twice: first only terms and list lengths, for the number of documents that have a
term, then whole lists. In a segment, each query looks at intervals of documents. A sparse table over each
posting list gives the largest impact of a term within an interval, and the sum over the terms bounds every
score in it. The intervals with the highest bounds are split first, each at a document of maximum impact,
which is scored exactly; the rest goes once no bound reaches the k-th best score so far. That score carries
over to a task's next segments.

Texts without terms and null texts are in no list and don't count in the statistics. Repeated documents are
ranked one by one; equal scores are ordered by id, null ids first. Rows that share a query id are one query
with the terms of them all; a query without terms finds nothing. With an empty corpus there are no results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm import spans
from stratum.session import new_work_dir

SEGMENT_BYTES = 4 << 20
#: Queries are searched in blocks of about this many bytes of text, which is all that a task keeps of them.
QUERY_BYTES = 2 << 20
#: Intervals of documents that a query splits at once.
SPLITS = 256
TOP = 50

_TERM = (spans.kinds(np.arange(256, dtype=np.uint32)) == spans.LETTER) & (np.arange(256) < 128)
_TERM[48:58] = True
_TERM[128:] = True
_NO_ID = np.iinfo(np.int64).min
INDEX = "ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary, n_docs long, n_terms long"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term of the texts, and the text that it is in."""
    data, offsets = spans.flat(texts)
    starts, ends = spans.runs(_TERM[data], offsets)
    return spans.Hasher(data, lower=True)(starts, ends), np.searchsorted(offsets, starts, "right") - 1


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(new)


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.binary())
                        for name, kind in map(str.split, INDEX.split(", "))])
    for block in spans.blocks(batches, "text", SEGMENT_BYTES):
        hashes, doc = term_hashes(block["text"])
        lengths = np.bincount(doc, minlength=len(block))
        order = np.argsort(hashes, kind="stable")
        hashes, doc = hashes[order], doc[order]
        posting = _starts(hashes, doc)
        counts = np.diff(np.append(posting, len(hashes)))
        hashes, doc = hashes[posting], doc[posting]
        term = _starts(hashes)
        arrays = [pc.fill_null(block["id"], _NO_ID).to_numpy(zero_copy_only=False), lengths.astype(np.int64), hashes[term],
                  np.append(term, len(hashes)).astype(np.int64), doc.astype(np.uint32), counts.astype(np.uint32)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [
            *(x.tobytes() for x in arrays), int((lengths > 0).sum()), int(lengths.sum())], strict=True))], schema)


def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of all documents to the folder `path`, which must not exist, and read it back."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(_index, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class Queries:
    """A block of queries: their ids, all their terms in order, and which of these each query has."""

    ids: pa.Array
    terms: np.ndarray
    members: list[np.ndarray]
    weights: np.ndarray | None = None


def _read_queries(rows: pa.Table) -> Queries:
    hashes, query = term_hashes(rows["text"].combine_chunks())
    terms, code = np.unique(hashes, return_inverse=True)
    bounds = np.searchsorted(query, np.arange(len(rows) + 1))
    return Queries(rows["id"].combine_chunks(), terms,
                   [np.unique(code[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


def _find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted terms are among the sorted terms, and where."""
    if not len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    held = np.flatnonzero(terms[at] == wanted)
    return held, at[held]


def _document_counts(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(wanted), np.int64)
    for batch in batches:
        for terms, starts in zip(batch["terms"], batch["starts"], strict=True):
            held, at = _find(np.frombuffer(terms.as_py(), np.uint64), wanted)
            total[held] += np.diff(np.frombuffer(starts.as_py(), np.int64))[at]
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])


class Maxima:
    """Sparse table over values: where the largest one of any range is."""

    def __init__(self, values: np.ndarray, longest: int):
        self.values = np.append(values, 0)  # the last one stands for empty ranges
        self._levels = [np.arange(len(values), dtype=np.int32)]
        for k in range(max(longest, 1).bit_length() - 1):
            left, right = self._levels[-1][:-(1 << k)], self._levels[-1][1 << k:]
            self._levels.append(np.where(values[left] >= values[right], left, right))
        self._offsets = np.cumsum([0, *map(len, self._levels[:-1])])
        self._flat = np.concatenate(self._levels)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Position of the largest value from each start up to its end, or len(values) - 1 if there is none."""
        size = ends - starts
        filled = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        offset = self._offsets[level]
        left = self._flat[np.where(filled, offset + starts, 0)]
        right = self._flat[np.where(filled, offset + ends - (1 << level), 0)]
        return np.where(filled, np.where(self.values[left] >= self.values[right], left, right), len(self.values) - 1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_segment(segment: dict, queries: Queries, best: list, k: int, n_docs: int, n_terms: int) -> None:
    """Update the best ids and scores of each query by the documents of a segment."""
    ids, lengths, starts = (np.frombuffer(segment[name], np.int64) for name in ("ids", "lengths", "starts"))
    held, at = _find(np.frombuffer(segment["terms"], np.uint64), queries.terms)
    held, at = held[queries.weights[held] > 0], at[queries.weights[held] > 0]
    if not len(held):
        return
    sizes = starts[at + 1] - starts[at]
    posting = spans.ranges(starts[at], sizes)
    doc = np.frombuffer(segment["docs"], np.uint32)[posting].astype(np.int64)
    tf = np.frombuffer(segment["counts"], np.uint32)[posting].astype(np.int64)
    norm = 50 + 50 * lengths * n_docs // n_terms
    impact = np.repeat(queries.weights[held], sizes) * (1_000_000_000 * tf // (1000 * tf + 20 * norm[doc]))
    list_ends = np.cumsum(sizes)
    place = np.full(len(queries.terms), -1)
    place[held] = np.arange(len(held))
    # lists follow each other, so that one search finds a document in any of them
    keys = np.repeat(np.arange(len(held)) * len(ids), sizes) + doc
    maxima = Maxima(impact, int(sizes.max()))
    doc = np.append(doc, 0)
    for q, members in enumerate(queries.members):
        lists = place[members]
        lists = lists[lists >= 0]
        if not len(lists):
            continue
        found_ids, found_scores = best[q]
        low, high = (list_ends - sizes)[lists][None], list_ends[lists][None]
        top = maxima(low, high)
        bound = maxima.values[top].sum(axis=1)
        while True:
            least = found_scores[-1] if len(found_scores) == k else 1
            alive = bound >= least
            low, high, top, bound = low[alive], high[alive], top[alive], bound[alive]
            if not len(bound):
                break
            order = np.argpartition(-bound, SPLITS)[:SPLITS] if len(bound) > SPLITS else np.arange(len(bound))
            a, b, at_top = low[order], high[order], top[order]
            split = doc[at_top[np.arange(len(order)), maxima.values[at_top].argmax(axis=1)]]
            middle = np.clip(np.searchsorted(keys, lists * len(ids) + split[:, None]), a, b)
            has = (middle < b) & (doc[middle] == split[:, None])
            score = np.where(has, maxima.values[middle], 0).sum(axis=1)
            enough = score >= least
            found_ids, found_scores = _best(np.append(found_ids, ids[split[enough]]),
                                            np.append(found_scores, score[enough]), k)
            a, b = np.concatenate([a, middle + has]), np.concatenate([middle, b])
            new = maxima(a, b)
            rest = np.ones(len(bound), bool)
            rest[order] = False
            low, high = np.concatenate([low[rest], a]), np.concatenate([high[rest], b])
            top, bound = np.concatenate([top[rest], new]), np.append(bound[rest], maxima.values[new].sum(axis=1))
        best[q] = found_ids, found_scores


def _search(batches: Iterable[pa.RecordBatch], queries: Queries, k: int, n_docs: int, n_terms: int,
            ) -> Iterator[pa.RecordBatch]:
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.members)
    for batch in batches:
        for i in range(len(batch)):
            segment = {name: batch[name][i].as_py() for name in batch.schema.names}
            _search_segment(segment, queries, best, k, n_docs, n_terms)
    ids, scores = (np.concatenate([x[i] for x in best]) if best else np.empty(0, np.int64) for i in (0, 1))
    query = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
    yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(query, pa.int64())), pa.array(ids, mask=ids == _NO_ID),
                                      pa.array(scores)], ["query_id", "doc_id", "score"])


def search(index: DataFrame, queries: DataFrame, k: int = TOP, query_id: str = "query_id", text: str = "text",
           query_bytes: int = QUERY_BYTES) -> DataFrame:
    """query_id, rank, doc_id and score of the k best documents of each query with a score above 0.

    With N documents that have terms, L terms in them all, and a term in df documents, its weight is
    w = floor(1000 ln((2N + 2) / (2df + 1))). Of a document with n terms, each term that it has tf times adds
    w * (10^9 tf div (1000 tf + 20m)) to the score, where m = 50 + (50 n N div L).
    """
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    rows = queries.groupBy(F.col(query_id).alias("id")).agg(F.array_join(F.collect_set(text), " ").alias("text"))
    size = queries.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = size // query_bytes + 1
    results = []
    for block in range(n_blocks):
        part = _read_queries(rows.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow())
        # at most one row per term of the block
        counts = index.select("terms", "starts").mapInArrow(
            partial(_document_counts, wanted=part.terms), "term long, df long").groupBy("term").agg(F.sum("df")).collect()
        part.weights = np.zeros(len(part.terms), np.int64)
        for term, df in counts:
            part.weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        kind = queries.schema[query_id].dataType.simpleString()
        results.append(index.select("ids", "lengths", "terms", "starts", "docs", "counts").mapInArrow(
            partial(_search, queries=part, k=k, n_docs=n_docs, n_terms=max(n_terms, 1)),
            f"query_id {kind}, doc_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return (reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))


def ranked_benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for the text of each benchmark item."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    index = build_index(docs, f"{new_work_dir(spark, 'search')}/index")
    return search(index, spark.read.parquet(f"{source_dir}/benchmark.parquet"), query_id="item_id") \
        .withColumnRenamed("query_id", "item_id")

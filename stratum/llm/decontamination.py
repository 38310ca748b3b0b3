"""Benchmark decontamination: verbatim matches of test items in the corpus, found with suffix arrays.

Every task sorts the word suffixes of its documents, block by block, and finds each test suffix
by binary search: all documents' suffixes that begin with the same window of words lie side by
side. Windows that follow each other in item and document make one longest match.

Words are runs of ASCII letters (in lower case), digits and characters beyond ASCII. A window is
`window` words of an item in a row; an item with fewer words is one window; an item without words
never matches. Only stretches of words that all occur in the benchmark can hold a window, so only
their suffixes are sorted. Null and empty documents have no words and no matches.

The benchmark is sent to the tasks in parts of at most PART_BYTES of text, one pass over each
block of documents per part, so its size is not limited by a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import spans

WINDOW = 10
PART_BYTES = 16 << 20
_WORD = np.arange(256) >= 128
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
MATCH = "array<struct<item_id: string, start: int, length: int>>"
_MATCH = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


class Benchmark:
    """The test suffixes of some items as numbers of distinct words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = [item for item, _ in items]
        self._data, offsets = spans.flat(pa.array([text for _, text in items], pa.string()))
        self._data = np.frombuffer(self._data.tobytes().lower(), np.uint8)
        starts, ends = spans.runs(_WORD[self._data], offsets)
        hashes = spans.Hasher(self._data)(starts, ends)
        self._hashes, first, words = np.unique(hashes, return_index=True, return_inverse=True)
        self._starts, self._lengths = starts[first], (ends - starts)[first]
        bounds = np.searchsorted(starts, offsets)
        item = np.repeat(np.arange(len(items)), np.diff(bounds))
        place = np.arange(len(starts)) - bounds[item]
        held = np.diff(bounds)[item]
        begins = place <= np.maximum(held - window, 0)
        self.item, self.place, self.size = item[begins], place[begins], np.minimum(held, window)[begins]
        self.words = np.concatenate([words, np.full(window, -1)])[np.flatnonzero(begins)[:, None] + np.arange(window)]
        self.words[np.arange(window) >= self.size[:, None]] = -1
        self.least = int(self.size.min()) if len(self.size) else 0

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word of lower-case data, -1 if no item has it; equal hashes are confirmed on the letters."""
        hashes = spans.Hasher(data)(starts, ends)
        found = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        at = np.flatnonzero((self._hashes[found] == hashes) & (self._lengths[found] == ends - starts))
        lengths = self._lengths[found[at]]
        same = data[spans.ranges(starts[at], lengths)] == self._data[spans.ranges(self._starts[found[at]], lengths)]
        right = np.add.reduceat(same, np.cumsum(lengths) - lengths) == lengths if len(at) else np.zeros(0, bool)
        out = np.full(len(starts), -1)
        out[at[right]] = found[at[right]]
        return out


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Positions of words in the order of the suffixes that start there, by doubling the sorted prefixes."""
    rank, size = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        later = np.zeros_like(rank)
        later[:-size] = rank[size:]
        pairs, new = np.unique(rank * (len(words) + 2) + later, return_inverse=True)
        rank, size = new.astype(np.int64) + 1, 2 * size
        if len(pairs) == len(words) or size >= len(words):
            return np.argsort(rank, kind="stable")


def _bound(words: np.ndarray, order: np.ndarray, wanted: np.ndarray, size: np.ndarray, after: bool) -> np.ndarray:
    """For each wanted window, how many sorted suffixes come before it (or, with after, up to its last match)."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order), np.int64)
    reach = np.arange(wanted.shape[1])
    padded = np.concatenate([words, np.full(wanted.shape[1], -2)])
    while (open_ := low < high).any():
        middle = (low + high) // 2
        own = padded[order[np.minimum(middle, len(order) - 1)][:, None] + reach]
        differs = (own != wanted) & (reach < size[:, None])
        at = differs.argmax(axis=1)
        each = np.arange(len(wanted))
        equal = ~differs[each, at]
        less = np.where(equal, after, own[each, at] < wanted[each, at])
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def find_matches(texts: pa.Array, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the longest matches as rows (text, item, first word in the text, words)."""
    data, offsets = spans.flat(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = spans.runs(_WORD[data], offsets)
    bounds = np.searchsorted(starts, offsets)
    none = np.empty((0, 4), np.int64)
    if not benchmark.least or not len(starts):
        return np.diff(bounds), none
    number = benchmark.numbers(data, starts, ends)
    first, last = spans.runs(number >= 0, bounds)
    long = last - first >= benchmark.least
    first, lengths = first[long], (last - first)[long] + 1  # each stretch with a break after it
    if not len(first):
        return np.diff(bounds), none
    position = spans.ranges(first, lengths)
    words = np.append(number, -1)[position]
    words[np.cumsum(lengths) - 1] = -1
    order = suffix_array(words)
    low = _bound(words, order, benchmark.words, benchmark.size, False)
    counts = _bound(words, order, benchmark.words, benchmark.size, True) - low
    window = np.repeat(np.arange(len(low)), counts)
    at = position[order[spans.ranges(low, counts)]]
    # windows that follow each other in the item and in the text belong to one match
    item, place, size = benchmark.item[window], benchmark.place[window], benchmark.size[window]
    text = np.searchsorted(bounds, at, "right") - 1
    order = np.lexsort((at, at - place, item, text))
    text, item, place, at, size = (x[order] for x in (text, item, place, at, size))
    new = np.ones(len(at), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (place[1:] != place[:-1] + 1)
    begins = np.flatnonzero(new)
    length = np.diff(np.append(begins, len(at))) - 1 + size[begins]
    return np.diff(bounds), np.stack([text[begins], item[begins], (at - bounds[text])[begins], length], axis=1)


def _search(batches: Iterable[pa.RecordBatch], text: str, window: int, parts: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    loaded = [Benchmark(part.value, window) for part in parts[:1]]
    for block in spans.blocks(batches, text):
        rows, names, n_words = [], [], None
        for k, part in enumerate(parts):
            benchmark = loaded[0] if k == 0 else Benchmark(part.value, window)
            n_words, found = find_matches(block[text], benchmark)
            rows.append(found)
            names += [benchmark.ids[i] for i in found[:, 1]]
        found = np.concatenate(rows)
        order = np.argsort(found[:, 0], kind="stable")
        matches = pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(order)), *(
            pa.array(found[order, i].astype(np.int32)) for i in (2, 3))], ["item_id", "start", "length"])
        offsets = np.searchsorted(found[order, 0], np.arange(len(block) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*block.columns, pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(
            pa.array(offsets), matches).cast(_MATCH)], [*block.schema.names, "n_words", "matches"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """The rows with n_words and matches: item_id, first word and number of words of each longest match.

    benchmark: item_id and text. Matches with other items or in other places of the item may overlap.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 2 * size // part_bytes + 1
    parts = []
    for k in range(n_parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == k) if n_parts > 1 else items
        parts.append(context.broadcast([(row["item_id"], row["text"]) for row in rows.collect()]))
    kept = docs.drop("n_words", "matches")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(MATCH).alias("matches")).schema
    return kept.mapInArrow(partial(_search, text=text, window=window, parts=parts), schema)


def hit_words(matches: str = "matches"):
    """Column: number of a document's words inside any match."""
    start = F.struct(F.lit(0).alias("reached"), F.lit(0).alias("hit"))

    def add(so_far, match):
        end = match["start"] + match["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(so_far["reached"], match["start"]))
        return F.struct(F.greatest(so_far["reached"], end).alias("reached"), (so_far["hit"] + fresh).alias("hit"))

    ordered = F.array_sort(F.transform(matches, lambda x: F.struct(x["start"], x["length"])))
    return F.aggregate(ordered, start, add, lambda x: x["hit"]).cast("long")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items that these come from."""
    found = benchmark_matches(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet")).drop("text")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda x: x["item_id"])))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))

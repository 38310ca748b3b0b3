"""Near duplicates by MinHash bands, sequential Bayesian pruning and exact verification.

A document's set holds its distinct runs of SHINGLE words (ASCII capitals as small letters, words
end at ASCII white space); with fewer words the whole sequence is its one shingle; without words
the set is empty and linked with nothing. Two documents are linked if the intersection of their
sets is at least 75 % of the union; groups are the connected components of these links.

1. Documents with equal sets are one node. Each node gets MinHash signatures and band keys.
2. In each band bucket every node is compared with the smallest one, not with all others.
3. Signatures are compared batch by batch; a pair goes as soon as the chance that it is similar
   enough, given the matches so far, is under MISS. Survivors are verified on their full sets.
4. Buckets whose nodes are still in different groups then compare all nodes across groups, so no
   link between groups that share a bucket is left out. They are cut into tiles: each task compares
   the signatures of one tile as a matrix, then the full sets of the nodes that still have a possible
   partner, and returns only which groups meet. Pairs never become rows.

A pair at the threshold shares no bucket with a chance of (1 - 0.75 ** 5) ** 40 = 0.00002.
Rows that share an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import spans
from stratum.llm.tiles import tiles
from stratum.operators.components import connected_components
from stratum.session import new_work_dir

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 40, 5
MISS = 1e-6
BATCH = 40  # signature places compared at a time
TILE_NODES, TILE_SHINGLES = 4096, 1 << 20  # a bucket is cut into parts of about this size; a tile holds two
BLOCK_PAIRS = 1 << 21  # pairs of a tile that are compared at a time
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_ADDED = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = spans.flat(texts)
    starts, ends = spans.runs(~spans.WHITE_SPACE[data], offsets)
    words = spans.Hasher(data, lower=True)(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    joined = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        joined = spans.mix(joined * np.uint64(3) + words[k:k + len(joined)])
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE:
            out.append(np.unique(joined[start:end - SHINGLE + 1]))
        else:
            whole = hashlib.blake2b(words[start:end].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64)[:end > start])
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the shingles under each of BANDS * ROWS hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(out, (_FACTORS * low[i:i + 1024] + _ADDED).min(axis=1), out=out)
    return out


def signatures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: size and fingerprint of its set, band keys, and one byte of each signature place."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(BANDS, dtype=np.uint64)
        for block in spans.blocks(batches, "text"):
            sizes, prints, bands, bits = [], [], [], []
            for shingles in shingle_sets(block["text"]):
                values = signature(shingles)
                keys = place
                for row in values.reshape(BANDS, ROWS).T:
                    keys = spans.mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
                sizes.append(len(shingles))
                prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(keys.view(np.int64))
                bits.append((values & np.uint32(255)).astype(np.uint8).tobytes())
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * BANDS),
                                            pa.array(np.concatenate(bands)))
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                                              keys, pa.array(bits, pa.binary())],
                                             ["doc_id", "n_shingles", "fingerprint", "bands", "signature"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, fingerprint binary, bands array<long>, signature binary")


def least_matches(places: int, similarity: float = PERCENT / 100, miss: float = MISS) -> int:
    """Fewest matches in so many places with which a pair may still be similar enough.

    Places match with chance s + (1 - s) / 256 at similarity s; every s is taken as equally likely before.
    """
    s = (np.arange(4000) + 0.5) / 4000
    chance = s + (1 - s) / 256
    for matches in range(places + 1):
        weight = matches * np.log(chance) + (places - matches) * np.log1p(-chance)
        weight = np.exp(weight - weight.max())
        if weight[s >= similarity].sum() >= miss * weight.sum():
            return matches
    return places


def prune(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs a, b whose signatures leave a chance of a link, with the number of matching places."""
    steps = [(n, least_matches(n)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (spans.flat(batch[x])[0].reshape(-1, BANDS * ROWS) for x in ("of_a", "of_b"))
            open_, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for n, least in steps:
                matches[open_] += (left[open_, n - BATCH:n] == right[open_, n - BATCH:n]).sum(axis=1)
                open_ = open_[matches[open_] >= least]
            yield pa.RecordBatch.from_arrays([batch["a"].take(pa.array(open_)), batch["b"].take(pa.array(open_)),
                                              pa.array(matches[open_])], ["a", "b", "matches"])

    of = lambda name: signed.select(F.col("doc_id").alias(name), F.col("signature").alias(f"of_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(compare, "a long, b long, matches long")


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs a, b whose full sets are similar enough."""
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, "of_a"):
            linked = []
            for left, right in zip(*(shingle_sets(block[x]) for x in ("of_a", "of_b")), strict=True):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(shared > 0 and 100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield block.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"of_{name}"))
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(
        confirm, "a long, b long")


def _possible(tile: pa.Table, rows: slice) -> np.ndarray:
    """Matrix of some rows of a tile by all: whether they are in different groups and near enough in size for a link."""
    size, group = (tile[x].to_numpy() for x in ("n_shingles", "component"))
    return (group[rows, None] != group) & (np.minimum.outer(size[rows], size) * 100 >= np.maximum.outer(size[rows], size) * PERCENT)


def open_members(tiled: DataFrame) -> DataFrame:
    """The rows of each tile whose signature leaves a chance of a link to another group in it."""
    steps = [(n, least_matches(n)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def compare(tile: pa.Table) -> pa.Table:
        signs = spans.flat(tile["signature"].combine_chunks())[0].reshape(-1, BANDS * ROWS)
        open_, rows = np.zeros(len(tile), bool), max(BLOCK_PAIRS // len(tile), 1)
        for i in range(0, len(tile), rows):
            a, b = np.nonzero(np.triu(_possible(tile, slice(i, i + rows)), i))
            a, matches = a + i, np.zeros(len(a), np.int64)
            for n, least in steps:
                matches += (signs[a, n - BATCH:n] == signs[b, n - BATCH:n]).sum(axis=1)
                left = matches >= least
                a, b, matches = a[left], b[left], matches[left]
            open_[a] = open_[b] = True
        return tile.drop_columns(["signature"]).filter(pa.array(open_))

    return tiled.groupBy("bucket", "tile").applyInArrow(
        compare, "bucket long, doc_id long, n_shingles long, component long, tile long")


def shared_shingles(sets: list[np.ndarray], rows: int) -> Iterator[np.ndarray]:
    """The intersection sizes of so many sets at a time with all sets, by matrix products over some shingles at a time."""
    shingles, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    column = (np.cumsum(times > 1) - 1)[code]
    often = times[code] > 1  # a shingle of one set only is in no intersection
    row, column = row[often], column[often]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = 2048
    for i in range(0, len(sets), rows):
        out = np.zeros((min(rows, len(sets) - i), len(sets)), np.float32)
        for first in range(0, int((times > 1).sum()), step):
            start, end = np.searchsorted(column, [first, first + step])
            has = np.zeros((len(sets), step), np.float32)
            has[row[start:end], column[start:end] - first] = 1
            out += has[i:i + rows] @ has.T
        yield out.astype(np.int64)


def meeting_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups a, b that links between the full sets of a tile's rows join."""
    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, "text"):
            sets = pa.array([x.tobytes() for x in shingle_sets(block["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([block["doc_id"], sets], ["doc_id", "shingles"])

    def join(tile: pa.Table) -> pa.Table:
        size = tile["n_shingles"].to_numpy()
        groups, group = np.unique(tile["component"].to_numpy(), return_inverse=True)
        meet, rows = np.eye(len(groups), dtype=bool), max(BLOCK_PAIRS // len(tile), 1)
        for i, shared in enumerate(shared_shingles([np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]], rows)):
            some = slice(i * rows, (i + 1) * rows)
            a, b = np.nonzero(_possible(tile, some) & (100 * shared >= PERCENT * (size[some, None] + size - shared)))
            meet[group[some][a], group[b]] = True
        lowest, meet = np.arange(len(groups)), meet | meet.T
        while True:
            lower = np.array([lowest[row].min() for row in meet], np.int64)
            if np.array_equal(lower, lowest):
                break
            lowest = lower
        met = np.flatnonzero(lowest != np.arange(len(groups)))
        return pa.table({"a": groups[lowest[met]], "b": groups[met]})

    wanted = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = wanted.select("doc_id", "text").mapInArrow(sets_of, "doc_id long, shingles binary")
    return members.join(sets, "doc_id").groupBy("bucket", "tile").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id of its group) and kept.

    Steps that several others read are written to the folder, a new one in the shared checkpoint folder by default.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(docs, doc_id, text), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = signed.join(sets, (signed.fingerprint == sets.fingerprint) & (signed.doc_id == sets.node), "left_semi")

    placed = nodes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                           F.min_by("n_shingles", "doc_id").alias("first_size"))
    shared = stored(placed.join(buckets.where("first < last"), "bucket"), "buckets")
    in_buckets = shared.select("doc_id").distinct()
    texts = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).join(
        in_buckets, "doc_id", "left_semi"), "texts")
    near_size = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * PERCENT  # else no link is possible

    pairs = shared.where((F.col("first") < F.col("doc_id")) & near_size(F.col("first_size"), F.col("n_shingles")))
    pairs = prune(pairs.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), signed)
    # one link joins a node to a group: take the most promising one first
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("matches", "a")).alias("a"))
    links = stored(verify(best, texts), "first-links")

    groups = connected_components(links)
    labelled = shared.join(groups, shared.doc_id == groups.node, "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = labelled.join(mixed.where("low < high").select("bucket"), "bucket")
    parts = F.greatest(F.count("*") / TILE_NODES, F.sum("n_shingles") / TILE_SHINGLES)
    members = stored(open_members(tiles(mixed, "bucket", "doc_id", parts).join(signed.select("doc_id", "signature"), "doc_id").select(
        "bucket", "doc_id", "n_shingles", "component", "tile", "signature")), "open-members")
    more = stored(meeting_groups(members, texts), "meeting-groups")

    groups = connected_components(links.unionByName(more))
    sets = sets.join(groups, sets.node == groups.node, "left").select(
        "fingerprint", F.coalesce("component", sets.node).alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("fingerprint")).alias("fingerprint")) \
        .join(sets, "fingerprint", "left") \
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))

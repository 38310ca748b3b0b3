"""Byte-level BPE: texts to token ids and back, merged and decoded by DuckDB queries inside each partition.

Encoding splits each text with the usual pattern for such vocabularies (contractions, then
letters, digits or other characters with one leading space, then white space). Every
distinct word of a partition is merged once: a recursive query holds the tokens of all words
as (word, position, token) rows, joins neighbours to the merge table, contracts each word's
leftmost pair of lowest rank, and repeats until no word has a pair left. Decoding puts the
bytes of the tokens together by an ordered aggregation.

Ids are kept as a binary column of little-endian unsigned 32-bit integers. Null and empty
texts give no ids and decode to no bytes. Rows are neither dropped nor reordered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm import spans

RANK_FILE = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 1 << 19  # of text coded at a time; what a worker needs grows with it, its speed doesn't
LONG_WORD = 400       # bytes; longer words are merged by a heap, which doesn't read the word again for each merge

MERGE_SQL = """
WITH RECURSIVE state(word, pos, token, live) AS (
    SELECT word, pos, token, true FROM letters
    UNION ALL
    SELECT s.word,
           CASE WHEN s.pos > best % 1024 THEN s.pos - 1 ELSE s.pos END,
           CASE WHEN s.pos = best % 1024 THEN best // 1024 ELSE s.token END,
           best IS NOT NULL
    FROM state s LEFT JOIN (
        SELECT a.word, min(m.merged * 1024 + a.pos) AS best
        FROM state a
        JOIN state b ON b.word = a.word AND b.pos = a.pos + 1
        JOIN merges m ON m.pair = a.token * 4294967296 + b.token
        WHERE a.live
        GROUP BY a.word
    ) USING (word)
    WHERE s.live AND (best IS NULL OR s.pos <> best % 1024 + 1)
)
SELECT word, pos, token FROM state WHERE NOT live ORDER BY word, pos
"""

# string_agg takes the rows in the order of the subquery; the connection has one thread
DECODE_SQL = """
SELECT part, unhex(string_agg(hex_bytes, '')) AS bytes
FROM (SELECT part, hex_bytes FROM tokens JOIN vocabulary USING (token) ORDER BY part, pos)
GROUP BY part ORDER BY part
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_points(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the words of all texts; a word ends where the next one or its text ends.

    points: the code points of all texts; offsets: where each text starts, and the end.
    """
    if not len(points):
        return np.empty(0, np.int64)
    kind = spans.kinds(points)
    edge = np.zeros(len(points) + 1, bool)
    edge[offsets] = True
    edge = edge[:-1]
    start = edge.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # one space belongs to the word after it; other white space before a word stands alone
    after_space = np.zeros(len(points), bool)
    after_space[1:] = (points[:-1] == 32) & (kind[1:] != 0) & ~edge[1:]
    start &= ~after_space
    start[:-1] |= (kind[:-1] == 0) & (kind[1:] != 0) & ~edge[1:]
    # contractions: an apostrophe that starts a word takes s, t, m, d, re, ve or ll after it
    quote = np.flatnonzero(start & (points == 39))
    ends = offsets[np.searchsorted(offsets, quote, "right")]
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    one = np.where(quote + 1 < ends, padded[quote + 1], 0)
    two = np.where(quote + 2 < ends, padded[quote + 2], 0)
    short = np.isin(one, [ord(x) for x in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    taken = short | long
    start[quote[taken] + 1] = False
    rest = (quote + np.where(short, 2, 3))[taken]
    start[rest[rest < len(points)]] = True
    return np.flatnonzero(start)


class Codec:
    """The merge table and vocabulary in DuckDB, and the words already merged in this process."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._db = duckdb.connect(config={"threads": 1})
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left * 4294967296 + right)
                    merged.append(rank)
        self._load("merges", pair=np.array(pairs, np.int64), merged=np.array(merged, np.int64))
        self._load("vocabulary", token=np.fromiter(ranks.values(), np.int64),
                   hex_bytes=pa.array([token.hex() for token in ranks]))
        self._byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        size = max(ranks.values()) + 1
        self._opens = np.zeros(size, bool)  # tokens that start with a space
        self._opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._words = spans.Memo(self._learn)

    def _load(self, name: str, **columns) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self._db.register(name, pa.table(columns))
        out = self._db.sql(sql).to_arrow_table()
        self._db.unregister(name)
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """Ids of one long word: the same merges, taken from a heap of (rank, position)."""
        parts: list[bytes | None] = [bytes([x]) for x in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def pair(i: int) -> tuple[int, int, bytes] | None:
            if i < 0 or after[i] >= len(parts):
                return None
            both = parts[i] + parts[after[i]]
            return (self._ranks[both], i, both) if both in self._ranks else None

        heap = [x for x in map(pair, range(len(parts))) if x]
        heapq.heapify(heap)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != both:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for x in filter(None, (pair(before[i]), pair(i))):
                heapq.heappush(heap, x)
        return [self._ranks[x] for x in parts if x is not None]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of each word: its own id if it is a token, else what is left when no pair can be merged."""
        found: list[bytes] = []
        short: list[tuple[int, bytes]] = []
        for word in map(str.encode, words):
            if word in self._ranks:
                found.append(np.uint32(self._ranks[word]).tobytes())
            elif len(word) > LONG_WORD:
                found.append(np.array(self._merge_long(word), "<u4").tobytes())
            else:
                short.append((len(found), word))
                found.append(b"")
        if short:
            lengths = np.array([len(word) for _, word in short])
            letters = np.frombuffer(b"".join(word for _, word in short), np.uint8)
            out = self._query(MERGE_SQL, "letters", word=np.repeat(np.arange(len(short)), lengths),
                              pos=spans.ranges(np.zeros(len(short), np.int64), lengths), token=self._byte_ids[letters])
            ids = out["token"].to_numpy().astype("<u4").tobytes()
            ends = 4 * np.cumsum(np.bincount(out["word"].to_numpy(), minlength=len(short)))
            for (i, _), start, end in zip(short, [0, *ends.tolist()], ends.tolist(), strict=False):
                found[i] = ids[start:end]
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        text, points, offsets = spans.code_points(texts)
        starts = split_points(points, offsets)
        ids, sizes = self._words.ids(text, points, starts, np.append(starts[1:], len(points))[:len(starts)])
        before = np.concatenate([[0], np.cumsum(sizes)])
        return spans.column_of(ids, 4 * before[np.searchsorted(starts, offsets)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each row of ids."""
        data, offsets = spans.flat(ids)
        tokens, offsets = np.frombuffer(data.tobytes(), "<u4"), offsets // 4
        opens = self._opens[tokens]
        opens[offsets[:-1][offsets[:-1] < len(tokens)]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(tokens))[:len(starts)]
        first, code = spans.distinct(tokens, starts, ends)
        lengths = (ends - starts)[first]
        found = self._query(DECODE_SQL, "tokens", part=np.repeat(np.arange(len(first)), lengths),
                            pos=spans.ranges(np.zeros(len(first), np.int64), lengths),
                            token=tokens[spans.ranges(starts[first], lengths)].astype(np.int64))
        out, at = spans.flat(found["bytes"].combine_chunks())
        sizes = np.diff(at)[code]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return spans.column_of(out[spans.ranges(at[:-1][code], sizes)], before[np.searchsorted(starts, offsets)])


_codecs: dict[str, Codec] = {}


def _codec(key: str, vocabulary: Broadcast) -> Codec:
    """The codec of this Python worker; Spark keeps workers for later tasks, which then know most words."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary.value)
    return _codecs[key]


def _shared(docs: DataFrame, ranks: dict[bytes, int]) -> tuple[str, Broadcast]:
    """A name for the vocabulary's content, and the vocabulary sent once to each executor."""
    content = repr(sorted(ranks.items())).encode()
    return hashlib.sha256(content).hexdigest(), docs.sparkSession.sparkContext.broadcast(ranks)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids",
                     decoded: str | None = None) -> DataFrame:
    """The rows with a binary column of token ids; with `decoded`, also the bytes that these ids decode to."""
    names = [ids, decoded] if decoded else [ids]
    fields = [T.StructField(name, T.BinaryType()) for name in names]
    kept = docs.drop(*names)
    shared = _shared(docs, ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*shared)
        for block in spans.blocks(batches, text, BLOCK_BYTES):
            tokens = codec.encode(block[text])
            new = [tokens] + ([codec.decode(tokens)] if decoded else [])
            yield pa.RecordBatch.from_arrays([*block.columns, *(x.cast(pa.binary()) for x in new)],
                                             names=[*block.schema.names, *names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))


def decode_documents(rows: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
                     decoded: str = "decoded") -> DataFrame:
    """The rows with a binary column of the bytes that their ids stand for."""
    kept = rows.drop(decoded)
    shared = _shared(rows, ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*shared)
        for block in spans.blocks(batches, ids, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([*block.columns, codec.decode(block[ids]).cast(pa.binary())],
                                             names=[*block.schema.names, decoded])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(decoded, T.BinaryType())]))


def byte_bpe_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the bytes decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, ranks, decoded="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

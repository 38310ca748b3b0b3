"""Token-id files: every id in the fewest bits that the vocabulary needs, in blocks with an offset table.

Layout of a file (all integers little-endian):
  header   b"TOKPACK1", bits per id (u32), ids per block (u32)
  blocks   the ids of the file one after the other, `bits` bits each, lowest bit first;
           each block starts at a byte and holds `ids per block` ids, the last one what is left
  footer   byte offset of each block (u64 each), number of blocks (u64), number of ids (u64)

A reader finds any id from its position: block = position // ids per block. numpy unpacks
whole blocks at once. A file's documents are described by rows (file, doc_id, start, n_tokens)
kept as a Parquet table beside the files; `start` counts the ids of all documents before it.

Writing is safe to repeat: every task attempt writes a file of its own name, and only the
files that a finished task names in its result belong to the set.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratum.llm import spans
from stratum.session import new_work_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
MAGIC = b"TOKPACK1"
BLOCK_IDS = 1 << 16  # a multiple of 8, so that every full block ends at a byte for any width
ROWS = "file string, doc_id long, file_start long, n_tokens long"


def bits_needed(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below the vocabulary's size; 1 at least."""
    return max(int(vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of `bits` bits, lowest bit first, padded to a whole byte."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(fields.reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of packed bytes."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = fields
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(-1)


class Writer:
    """Writes ids to one file, a block at a time."""

    def __init__(self, sink, bits: int):
        self._sink, self._bits, self._rest = sink, bits, np.empty(0, np.uint32)
        self._offsets: list[int] = []
        self.count = 0
        self._at = sink.write(MAGIC + struct.pack("<II", bits, BLOCK_IDS))

    def add(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        ids = np.concatenate([self._rest, ids])
        whole = len(ids) - len(ids) % BLOCK_IDS
        for start in range(0, whole, BLOCK_IDS):
            self._block(ids[start:start + BLOCK_IDS])
        self._rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self._offsets.append(self._at)
        self._at += self._sink.write(pack(ids, self._bits))

    def close(self) -> None:
        if len(self._rest):
            self._block(self._rest)
        self._sink.write(np.array([*self._offsets, len(self._offsets), self.count], "<u8").tobytes())


class Reader:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self._source = source
        magic, self._bits, self._per_block = struct.unpack("<8sII", source.read_at(16, 0))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        size = source.size()
        blocks, self.count = struct.unpack("<QQ", source.read_at(16, size - 16))
        table = size - 16 - 8 * blocks
        self._offsets = np.append(np.frombuffer(source.read_at(8 * blocks, table), "<u8").astype(np.int64), table)

    def ids(self, start: int, count: int) -> np.ndarray:
        """Ids from position `start`; reads only the blocks that hold them."""
        if count == 0:
            return np.empty(0, np.uint32)
        first, last = start // self._per_block, (start + count - 1) // self._per_block
        data = self._source.read_at(int(self._offsets[last + 1] - self._offsets[first]), int(self._offsets[first]))
        held = min((last + 1) * self._per_block, self.count) - first * self._per_block
        return unpack(data, self._bits, held)[start - first * self._per_block:][:count]


_memos: dict[str, spans.Memo] = {}


def _memo(key: str, vocabulary: Broadcast) -> spans.Memo:
    """Words already encoded by this Python worker, which Spark keeps for later tasks."""
    if key not in _memos:
        tokenizer = Tokenizer.from_str(vocabulary.value)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        _memos.clear()
        _memos[key] = spans.Memo(lambda words: [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(
            words, add_special_tokens=False)])
    return _memos[key]


# ASCII marks that neither join a contraction nor take a combining character
_MARKS = np.isin(np.arange(128), [ord(x) for x in '!"#$%&()*+,-./:;?@[\\]^_`{|}~'])


def word_spans(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces that can be encoded apart: words between white space, cut again
    where a letter meets an ASCII mark."""
    starts, ends = spans.runs((points > 32) | (points < 9) | ((points > 13) & (points < 32)), offsets)
    letter = (spans.kinds(points) == spans.LETTER) & (points != 0x130)  # whose small form ends in a combining dot
    mark = (points < 128) & _MARKS[np.minimum(points, 127)]
    cut = np.zeros(len(points) + 1, bool)
    cut[1:-1] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    cut[starts] = cut[ends] = False
    cuts = np.flatnonzero(cut)
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def encode(texts: pa.Array, memo: spans.Memo, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each followed by end_id, and where each text's ids start and the last ones end.

    This kind of vocabulary ignores case and has no token across white space or between letters
    and marks, so each distinct piece is encoded once.
    """
    text, points, offsets = spans.code_points(texts, lower=True)
    starts, ends = word_spans(points, offsets)
    ids, sizes = memo.ids(text, points, starts, ends)
    before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
    return np.insert(ids, before[1:], end_id), before + np.arange(len(before))


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every whole text, add end_id after each, and write the ids in ascending order of doc_id.

    Returns one row per document: file, doc_id, start (over all files) and n_tokens. Null and
    empty texts hold just end_id; documents with the same id stay apart, in any order.
    The folder must be one that every executor can write to; the rows are stored there too.
    """
    spark = docs.sparkSession
    shared, key = spark.sparkContext.broadcast(tokenizer_json), hashlib.sha256(tokenizer_json.encode()).hexdigest()
    bits = bits_needed(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        memo = _memo(key, shared)
        store.create_dir(f"{path}/ids", recursive=True)
        name = f"ids/{uuid.uuid4().hex}.tok"
        with store.open_output_stream(f"{path}/{name}") as sink:
            writer = Writer(sink, bits)
            for block in spans.blocks(batches, "text"):
                ids, offsets = encode(block["text"], memo, end_id)
                starts = pa.array(writer.count + offsets[:-1])
                writer.add(ids)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(block)), block["doc_id"], starts,
                                                  pa.array(np.diff(offsets))], ["file", "doc_id", "file_start", "n_tokens"])
            writer.close()

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, ROWS).write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    # one row per file: ids in the files before it
    files = written.groupBy("file").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"),
                                        F.sum("n_tokens").alias("held"))
    before = Window.orderBy(F.asc_nulls_first("lowest"), F.asc_nulls_first("highest"), "file")
    files = files.select("file", (F.sum("held").over(before) - F.col("held")).alias("before"))
    return written.join(files, "file").select("file", "doc_id", (F.col("before") + F.col("file_start")).alias("start"),
                                              "file_start", "n_tokens")


def read_token_files(rows: DataFrame, folder: str) -> DataFrame:
    """The rows of write_token_files with each document's ids, read back from the files as a binary column
    of little-endian unsigned 32-bit integers."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, reader = None, None
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = []
                for file, at, count in zip(*(part[x].to_pylist() for x in ("file", "file_start", "n_tokens")), strict=True):
                    if file != name:
                        name, reader = file, Reader(store.open_input_file(f"{path}/{file}"))
                    ids.append(reader.ids(at, count).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 [*part.schema.names, "token_ids"])

    return rows.mapInArrow(read, f"{ROWS.replace('file_start', 'start long, file_start')}, token_ids binary")


def packed_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and describe each document from what the files hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as lines:
        vocabulary = lines.read()
    folder = folder or new_work_dir(spark, "token-files")
    rows = write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary, folder)
    ids = read_token_files(rows, folder)
    return ids.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("token_ids").alias("ids_crc32"))

"""Token ids as equal-length sequences in Arrow stream files.

A file holds record batches of two fixed-size-list columns: ``input_ids`` (16-bit
where the vocabulary allows) and ``mask`` (true for ids, false for the padding
that fills a file's last sequence). Every batch but the last has the same number
of sequences, so the place of any id follows from its number, and a reader that
maps the file into memory gets it without copying. Documents follow each other in
ascending doc_id order, each closed by the end id.

``documents`` beside the files lists each document's file, offset and length, and
``files`` the files of finished tasks. A task that is run again writes a new file;
what no list names was left by a lost task and is ignored.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 2
# Texts are cut where a new piece always begins: before white space, and where letters or digits end.
UNIT = re.compile(r"\s*[^\W_]+|\s*(?:[^\w\s]|_)+[^\W_]*|\s+$")
# This many encoded units are remembered per worker.
REMEMBERED_UNITS = 600_000
# Python takes these for white space, tokenizers do not; a text with one of them is a unit of its own.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


class TextEncoder:
    """Encodes texts with a byte-level tokenizer file, remembering the ids of frequent units.

    A text's ids are those of its units in turn. Units that begin with white space
    can be joined and encoded at once, which is faster than one by one.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character stands for one byte
            self._n_bytes[i] = len(token)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        units = [[text] if SEPARATORS.search(text) else UNIT.findall(text) for text in texts]
        if len(self._known) > REMEMBERED_UNITS:
            self._known.clear()
        self._learn({unit for some in units for unit in some}.difference(self._known))
        known = self._known
        return [np.frombuffer(b"".join([known[unit] for unit in some]), self.dtype) for some in units]

    def _learn(self, units: set[str]) -> None:
        joined = [u for u in units if u[:1].isspace() and not u[-1:].isspace() and not SEPARATORS.search(u)]
        for unit in units.difference(joined):
            self._known[unit] = np.array(self._ids(unit), self.dtype).tobytes()
        ids = np.array(self._ids("".join(joined)), self.dtype)
        ends = np.searchsorted(np.cumsum(self._n_bytes[ids]), np.cumsum([len(u.encode()) for u in joined])) + 1
        raw, size, start = ids.tobytes(), self.dtype.itemsize, 0
        for unit, end in zip(joined, ends.tolist()):
            self._known[unit] = raw[start * size:end * size]
            start = end

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


_encoders: dict[str, TextEncoder] = {}


def _encoder(tokenizer_file: str) -> TextEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


class SequenceWriter:
    """Packs ids into sequences and writes full batches as they fill."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        self._length, self._dtype = length, dtype
        lists = lambda kind: pa.list_(pa.field("item", kind, nullable=False), length)
        self._schema = pa.schema([("input_ids", lists(pa.from_numpy_dtype(dtype))), ("mask", lists(pa.bool_()))])
        store, where = fs.FileSystem.from_uri(path)
        store.create_dir(where.rpartition("/")[0], recursive=True)
        self._file = store.open_output_stream(where)
        self._out = pa.ipc.new_stream(self._file, self._schema)
        self._waiting, self._n_waiting = [], 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        full = self._length * BATCH_SEQUENCES
        if self._n_waiting >= full:
            ids = np.concatenate(self._waiting)
            whole = len(ids) // full * full
            for at in range(0, whole, full):
                self._write(ids[at:at + full], full)
            self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < n_real)]
        self._out.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(x, type=f.type) for x, f in zip(columns, self._schema)],
            schema=self._schema))

    def close(self) -> None:
        ids = np.concatenate([*self._waiting, np.zeros(0, self._dtype)])
        if len(ids):
            self._write(np.concatenate([ids, np.zeros(-len(ids) % self._length, self._dtype)]), len(ids))
        self._out.close()
        self._file.close()


class SequenceReader:
    """Random access to a file's ids, without copying where they lie in one batch."""

    def __init__(self, path: str):
        store, where = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self._file = pa.memory_map(where) if local else store.open_input_file(where)
        self._batches = [self._flat(b) for b in pa.ipc.open_stream(self._file)]
        self._size = len(self._batches[0]) if self._batches else 1

    @staticmethod
    def _flat(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("input_ids").flatten().to_numpy(zero_copy_only=True)

    def ids(self, start: int, count: int) -> np.ndarray:
        first, last = start // self._size, max(start, start + count - 1) // self._size
        if first == last:
            return self._batches[first][start - first * self._size:][:count]
        joined = np.concatenate(self._batches[first:last + 1])
        return joined[start - first * self._size:][:count]


def write_sequences(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                    length: int = SEQUENCE_LENGTH) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order under ``path``.

    ``path`` must be a new folder in storage that all executors share. Null texts
    count as empty and give the end id alone. Null doc_ids come first; rows that
    repeat a doc_id stay, one after the other. Other columns are ignored. An empty
    table gives no files. A document's length is limited by memory only.
    """
    root = path if re.match(r"\w+:", path) else f"file://{path}"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, at = _encoder(tokenizer_file), None, 0
        name = f"{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                writer = writer or SequenceWriter(f"{root}/sequences/{name}", encoder.dtype, length)
                counts = []
                for ids in encoder.encode([x or "" for x in part.column("text").to_pylist()]):
                    writer.add(np.append(ids, encoder.dtype.type(end_id)))
                    counts.append(len(ids) + 1)
                ends = at + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([name] * part.num_rows), part.column("_range"),
                     pa.array(ends - counts), pa.array(counts, pa.int64())],
                    names=["doc_id", "file", "file_number", "offset", "n_tokens"])
                at = int(ends[-1])
        if writer:
            writer.close()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.orderBy("doc_id").withColumn("_range", F.spark_partition_id())
    ordered.mapInArrow(written, "doc_id long, file string, file_number int, offset long, n_tokens long") \
        .write.parquet(f"{path}/documents")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files under ``path``, with ids read back from the files.

    doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers). Each file is
    read by the tasks that hold its documents.
    """
    root = path if re.match(r"\w+:", path) else f"file://{path}"
    listed = spark.read.parquet(f"{path}/documents")
    files = listed.groupBy("file", "file_number").agg(F.sum("n_tokens").alias("_n"))
    before = files.select("file", (F.sum("_n").over(Window.orderBy("file_number")) - F.col("_n")).alias("_before"))
    placed = listed.join(F.broadcast(before), "file")  # one row per file

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, offset, count in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(f"{root}/sequences/{file}")
                sums.append(zlib.crc32(reader.ids(offset, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("doc_id", (F.col("_before") + F.col("offset")).alias("start"), "n_tokens", "file", "offset") \
        .mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Token sequences in Arrow files with random access.

Each file is an Arrow IPC file whose batches hold two fixed-size-list columns:
`ids` (equal-length sequences) and `mask` (false for the padding after a file's
last id). Uncompressed fixed-size lists lie in the file as they do in memory,
so a reader maps the file and takes sequence k without copying or parsing. An
index file beside it says where each document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.common import stored
from obsflow.llm.textbytes import row_slices
from obsflow.llm.tokens import worker_tokenizer
from obsflow.session import new_run_dir

SEQUENCES_PER_BATCH = 512

INDEX = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
_FILES = "part int, path string, sequence_length long, n_documents long, n_tokens long"


def _sequence_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema({"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length)})


class SequenceWriter:
    """Writes a stream of ids as equal-length sequences."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = _sequence_schema(length, id_type)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.count = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.id_type.to_pandas_dtype()))
        self.count += len(ids)
        step = self.length * SEQUENCES_PER_BATCH
        if self.count >= step:  # only the last batch may be shorter
            ids = np.concatenate(self.waiting)
            full = len(ids) // step * step
            self._write(ids[:full], full)
            self.waiting, self.count = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, real: int) -> None:
        step = self.length * SEQUENCES_PER_BATCH
        for at in range(0, len(ids), step):
            part = ids[at : at + step]
            mask = pa.array(np.arange(at, at + len(part)) < real)
            lists = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(part), mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.count:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


class SequenceReader:
    """Random access to the sequences of a file; the arrays are views of the mapped file where it is local."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size

    def batches(self) -> Iterator[np.ndarray]:
        """The real ids of each batch, in order."""
        for i in range(self.file.num_record_batches):
            batch = self.file.get_batch(i)
            ids, mask = batch["ids"].flatten(), batch["mask"].flatten()
            yield ids.to_numpy()[: mask.true_count]

    def sequence(self, k: int) -> tuple[np.ndarray, pa.Array]:
        """Sequence k and its mask."""
        batch = self.file.get_batch(k // SEQUENCES_PER_BATCH)
        at = k % SEQUENCES_PER_BATCH * self.length
        return batch["ids"].flatten().to_numpy()[at : at + self.length], batch["mask"].flatten().slice(at, self.length)


def _write(tokenizer: str, folder: str, length: int, end_id: int):
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        id_type = pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        # A task that runs again writes new files; only listed ones count.
        path = f"{folder}/{uuid.uuid4().hex}"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rsplit("/", 1)[0])
        total = documents = 0
        with store.open_output_stream(f"{name}.arrow") as sink, store.open_output_stream(f"{name}.index.arrow") as beside:
            out, index = SequenceWriter(sink, length, id_type), pa.ipc.new_file(beside, INDEX)
            for batch in batches:
                for rows in row_slices(batch.column("text"), 2 << 20):
                    ids, borders = encoder.encode(batch.column("text")[rows.start : rows.stop])
                    ids = np.insert(ids, borders[1:], end_id)
                    sizes = np.diff(borders) + 1
                    out.add(ids)
                    index.write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id")[rows.start : rows.stop], pa.array(total + np.cumsum(sizes) - sizes), pa.array(sizes)], schema=INDEX))
                    total, documents = total + len(ids), documents + len(sizes)
            out.close()
            index.close()
        if documents:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path], "sequence_length": [length], "n_documents": [documents], "n_tokens": [total]})

    return written


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Write the token ids of `docs` (doc_id, text) in ascending doc_id order; list the files.

    `end_id` follows each document; a null or empty text has nothing else. Rows
    without doc_id come first, repeated rows one after the other. `folder`
    defaults to a new one in the cluster's shared folder and must be one that
    every executor can reach. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-files")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_write(tokenizer, folder, length, end_id), _FILES), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, base in (x for batch in batches for x in zip(batch["path"].to_pylist(), batch["base"].to_pylist())):
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_file(f"{name}.index.arrow") as source:
            index = pa.ipc.open_file(source).read_all()
        ids = SequenceReader(f"{path}.arrow").batches()
        held, crcs = np.zeros(0, np.uint32), []
        for size in index["n_tokens"].to_pylist():
            crc = 0
            while size:
                if not len(held):
                    held = next(ids)
                crc = zlib.crc32(held[:size].astype("<u4").tobytes(), crc)
                size, held = size - len(held[:size]), held[size:]
            crcs.append(crc)
        for batch in index.append_column("ids_crc32", pa.array(crcs, pa.int64())).combine_chunks().to_batches(10_000):
            yield batch.set_column(1, "start", pa.array(batch["start"].to_numpy() + base))


def token_file_documents(files: DataFrame) -> DataFrame:
    """What the files hold, by document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    based = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "base")
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return based.repartition(parts, "path").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")

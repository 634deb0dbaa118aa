"""Token-id files for training: concatenated ids with Elias-Fano document boundaries.

A data set is a folder of numbered shard files plus a ``manifest`` table. A shard
holds documents in ascending id order, or in one made for training::

    ids of all documents, packed little-endian (2 bytes each for vocabularies up to 65,536, else 4)
    Elias-Fano structure of the documents' end offsets in the shard
    Elias-Fano structure of the document ids, less the smallest; plain 64-bit ids if they do not ascend
    trailer: bytes per id, whether ids ascend, smallest document id, documents without an id, sizes of both structures, magic

so a reader finds any document's ids with two ``select`` calls and one range read.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.elias_fano import EliasFano
from pitwall.llm.tokens import TokenizerFile, text_slices

MAGIC = b"TOKIDS02"
_TRAILER = struct.Struct("<B?qQQQ8s")
MANIFEST_SCHEMA = "shard int, file string, documents bigint, tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a shared folder given as a path or URI."""
    folder = re.sub("^s3[an]:", "s3:", folder)
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def trailer(width: int, ascending: bool, first: int, unnamed: int, ends: bytes, keys: bytes) -> bytes:
    return _TRAILER.pack(width, ascending, first, unnamed, len(ends), len(keys), MAGIC)


def shuffled(seed: int = 5) -> Column:
    """An order for ``write_token_files`` that scatters the documents, repeated rows included.

    It is drawn from each row's place in the input, so a stored table comes out the same every time it is cut into the same splits.
    """
    return F.xxhash64(F.lit(seed), F.monotonically_increasing_id())


def write_token_files(docs: DataFrame, tokenizer: TokenizerFile, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, order: Column | None = None) -> None:
    """Encode every whole text (null: empty), append ``end_id`` to each and write the shards.

    Documents are range-partitioned and sorted by id, so shard order is id order;
    documents without an id come first, and rows that share an id stay neighbours.
    With ``order``, they are dealt to shards and sorted by that column instead, and only
    within a shard do documents without an id come first.
    A shard is written as it is encoded, under a name of its own per attempt, and
    counts only once the manifest names it: a lost or repeated task leaves at most
    an unnamed file.
    """
    ascending = order is None
    _open(folder)  # An unknown kind of store fails here, before any work.

    def write(batches):
        encoder = tokenizer.encoder()
        end = np.array([end_id], encoder.dtype).tobytes()
        name = f"{uuid.uuid4().hex}.ids"
        store, path = _open(folder)
        lengths: list[int] = []
        ids: list[int | None] = []
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            ids += batch["id"].to_pylist()
            for part in text_slices(batch["text"].to_pylist()):
                encoded = encoder.encode(part)
                lengths += [len(e) // encoder.dtype.itemsize + 1 for e in encoded]
                out.write(end.join([*encoded, b""]))
        if out is None:
            return
        known = np.array([i for i in ids if i is not None], "<i8")
        first = int(known[0]) if len(known) else 0
        keys = EliasFano.encode((known - first).view(np.uint64)).to_bytes() if ascending else known.tobytes()
        structures = [EliasFano.encode(np.cumsum(lengths)).to_bytes(), keys]
        out.write(b"".join(structures) + trailer(encoder.dtype.itemsize, ascending, first, len(ids) - len(known), *structures))
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"shard": TaskContext.get().partitionId(), "file": name, "documents": len(ids), "tokens": sum(lengths)}],
            pa.schema([("shard", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    if ascending:
        placed = rows.repartitionByRange("id").sortWithinPartitions("id")
    else:
        placed = rows.withColumn("order", order).repartitionByRange("order") \
            .sortWithinPartitions(F.col("id").isNotNull(), "order").select("id", "text")
    placed.mapInArrow(write, MANIFEST_SCHEMA) \
        .write.parquet(f"{folder.rstrip('/')}/manifest")


class Shard:
    """One shard file: boundaries in memory, ids read on demand."""

    def __init__(self, folder: str, name: str):
        store, path = _open(folder)
        self._file = store.open_input_file(f"{path}/{name}")
        size = self._file.size()
        width, self._ascending, first, unnamed, ends, keys, magic = _TRAILER.unpack(
            self._file.read_at(_TRAILER.size, size - _TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token-id file")
        self.dtype = np.dtype(f"<u{width}")
        at = size - _TRAILER.size - ends - keys
        self.ends = EliasFano.from_bytes(self._file.read_at(ends, at))
        self._keys, self._first, self._unnamed = self._file.read_at(keys, at + ends), first, unnamed

    def __len__(self) -> int:
        return self.ends.n

    def ids(self, first: int, last: int | None = None) -> np.ndarray:
        """Token ids of document ``first``, or of those up to but without ``last``."""
        start = self.ends.select(first - 1) if first else 0
        end = self.ends.select((first + 1 if last is None else last) - 1)
        width = self.dtype.itemsize
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), self.dtype)

    def doc_ids(self) -> list[int | None]:
        if self._ascending:
            keys = EliasFano.from_bytes(self._keys).values().view(np.int64) + self._first
        else:
            keys = np.frombuffer(self._keys, "<i8")
        return [None] * self._unnamed + keys.tolist()


def read_token_files(spark: SparkSession, folder: str, slice_documents: int = 2_000) -> DataFrame:
    """Every document of a data set: id, offset of its first id, number of ids and their CRC-32.

    The checksum is over the ids as little-endian unsigned 32-bit integers. The
    manifest (a row per shard) gives each shard's offset; shards are read in
    parallel, a slice of documents at a time.
    """
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder.rstrip('/')}/manifest").orderBy("shard").collect()
    starts = np.cumsum([0, *(s.tokens for s in shards)]).tolist()
    tasks = spark.createDataFrame([(s.file, start) for s, start in zip(shards, starts)], "file string, start bigint")

    def read(batches):
        for batch in batches:
            for name, base in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                shard = Shard(folder, name)
                ends = np.concatenate([[0], shard.ends.values()]).astype(np.int64)
                doc_ids = shard.doc_ids()
                for first in range(0, len(shard), slice_documents):
                    last = min(first + slice_documents, len(shard))
                    ids = shard.ids(first, last).astype("<u4")
                    cuts = (ends[first:last + 1] - ends[first]).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[first:last], pa.int64()), pa.array(ends[first:last] + base),
                        pa.array(np.diff(ends[first:last + 1])),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tasks.repartitionByRange(max(1, len(shards)), "file").mapInArrow(read, DOCUMENT_SCHEMA)

"""Token-id files: a corpus as one long array of ids with compact document boundaries.

The array is cut into shards, one Parquet row each, so that Spark's own
writers commit it. A shard holds its ids as two or four bytes each and the
boundaries of its documents as an Elias-Fano code: about two bits and the
low bits of each offset, with samples from which any boundary is found.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.llm.encoding import encoder, word_vocabulary
from pitchline.session import scratch_path

END_ID = 2
SHARD_IDS = 1 << 20
SAMPLE = 64
_SCHEMA = "part long, shard long, doc_ids array<long>, n_ids long, id_bytes int, boundaries binary, ids binary"


class EliasFano:
    """A rising sequence of numbers: low bits packed, high bits in unary, every 64th one's place sampled."""

    _HEAD = "<QQ"

    def __init__(self, code: bytes):
        self.n, self.low_bits = struct.unpack_from(self._HEAD, code)
        at = struct.calcsize(self._HEAD)
        lows = -(-self.n * self.low_bits // 8)
        samples = -(-self.n // SAMPLE)
        self.lows = np.frombuffer(code, np.uint8, lows, at)
        self.samples = np.frombuffer(code, "<u4", samples, at + lows)
        self.highs = np.frombuffer(code, np.uint8, offset=at + lows + 4 * samples)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        n = len(values)
        low_bits = max(int(values[-1] // n).bit_length() - 1, 0) if n else 0
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(n)
        highs = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        highs[places] = 1
        return b"".join([struct.pack(cls._HEAD, n, low_bits), np.packbits(lows.astype(np.uint8)).tobytes(),
                         places[::SAMPLE].astype("<u4").tobytes(), np.packbits(highs).tobytes()])

    def select(self, i: int) -> int:
        """The i-th number, reading only from its sample on."""
        place, rank = int(self.samples[i // SAMPLE]), i % SAMPLE
        first = place // 8
        length = 16
        while True:
            ones = np.flatnonzero(np.unpackbits(self.highs[first:first + length]))
            ones = ones[ones >= place - 8 * first]
            if len(ones) > rank:
                break
            length *= 4
        bit = i * self.low_bits
        bits = np.unpackbits(self.lows[bit // 8:(bit + self.low_bits + 7) // 8])[bit % 8:bit % 8 + self.low_bits]
        low = int(bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64)))
        return ((8 * first + int(ones[rank]) - i) << self.low_bits) | low

    def values(self) -> np.ndarray:
        """All numbers at once."""
        highs = np.flatnonzero(np.unpackbits(self.highs))[:self.n] - np.arange(self.n)
        lows = np.unpackbits(self.lows)[:self.n * self.low_bits].reshape(self.n, self.low_bits).astype(np.int64)
        return (highs << self.low_bits) | (lows @ (1 << np.arange(self.low_bits, dtype=np.int64)))


def write_token_ids(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode whole texts and write their ids in ascending doc_id order, null ids first.

    Each document ends with ``end_id``, also an empty or null text. Rows of
    the same id follow each other in an order their texts fix.
    """
    vocabulary = vocabulary or word_vocabulary()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held, doc_ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            nonlocal held, doc_ids, size, number
            lengths = np.concatenate([n for n, _ in held])
            ids = np.concatenate([x for _, x in held])
            kind = "<u2" if not len(ids) or ids.max() < 2**16 else "<u4"
            row = {"part": part, "shard": number, "doc_ids": doc_ids, "n_ids": len(ids), "id_bytes": int(kind[-1]),
                   "boundaries": EliasFano.encode(np.concatenate([[0], np.cumsum(lengths)])),
                   "ids": ids.astype(kind).tobytes()}
            held, doc_ids, size, number = [], [], 0, number + 1
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int64()), ("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                ("id_bytes", pa.int32()), ("boundaries", pa.binary()), ("ids", pa.binary())]))

        for batch in batches:
            names, done = batch.column("doc_id").to_pylist(), 0
            for ids, at in encoder(vocabulary).encode(batch.column("text")):
                rows, first = len(at) - 1, 0
                ids, at = np.insert(ids, at[1:], end_id), at + np.arange(rows + 1)
                while first < rows:
                    last = max(first + 1, int(np.searchsorted(at, at[first] + SHARD_IDS - size, "right")) - 1)
                    held.append((np.diff(at[first:last + 1]), ids[at[first]:at[last]]))
                    doc_ids += names[done + first:done + last]
                    size += int(at[last] - at[first])
                    first = last
                    if size >= SHARD_IDS or first < rows:
                        yield shard()
                done += rows
        if held:
            yield shard()

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
              .sortWithinPartitions("doc_id", F.xxhash64("text"))
              .mapInArrow(shards, _SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the whole array: doc_id, start, n_tokens and ids_crc32.

    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    """
    written = spark.read.schema(_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = EliasFano(row["boundaries"]).values()
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                n = len(row["doc_ids"])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * n, pa.int64()), "shard": pa.array([row["shard"]] * n, pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "at": at[:-1], "n_tokens": np.diff(at),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())})

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start")
                            ).join(parts, "part")
    return (written.mapInArrow(documents, "part long, shard long, doc_id long, at long, n_tokens long, ids_crc32 long")
                   .join(starts, ["part", "shard"])
                   .select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("at")).alias("start"),
                           "n_tokens", "ids_crc32"))


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write the ids of all documents to ``path`` (by default a new scratch folder) and read the files back."""
    spark = documents.sparkSession
    path = path or scratch_path(spark, "token-ids")
    write_token_ids(documents, path)
    return read_token_ids(spark, path)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id files of the documents of a data folder, read back."""
    return encode_documents(texts.documents(spark, data_dir))

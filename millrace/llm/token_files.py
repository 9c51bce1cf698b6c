"""Token files: a corpus as token ids, packed in blocks with patched frames of reference.

A document's ids are cut into blocks.  A block stores its smallest id once and the differences from it
with as many bits as most of them need; the few that need more are listed with their places, and
only their low bits are packed with the rest.  ``block_at`` says where each block of a document begins,
so any stretch of a document can be read without what comes before it.

A folder of token files holds two Parquet tables: ``tokens``, with one row per document in
ascending order, and ``files``, with one row per file that says how many ids precede it.

A block is, in little-endian order: smallest id (4 bytes), number of ids (2), bits of a packed
difference (1), number of exceptions (2), the packed differences, the places of the exceptions
(2 bytes each) and what their differences have above the packed bits (4 bytes each).
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from millrace.llm.packing import encoder
from millrace.session import scratch_path
from millrace.sources.tables import read_table

BLOCK = 1024
HEAD = struct.Struct("<IHBH")


def pack_block(ids: np.ndarray, percentile: float) -> bytes:
    """One block of up to 65,535 ids; differences up to the given percentile fit the packed width."""
    least = int(ids.min())
    above = ids.astype(np.uint32) - np.uint32(least)
    width = int(np.percentile(above, percentile, method="higher")).bit_length()
    at = np.flatnonzero(above >> np.uint64(width))
    bits = (above[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return b"".join([HEAD.pack(least, len(ids), width, len(at)), np.packbits(bits, bitorder="little").tobytes(),
                     at.astype("<u2").tobytes(), (above[at] >> np.uint64(width)).astype("<u4").tobytes()])


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``at``."""
    least, count, width, exceptions = HEAD.unpack_from(data, at)
    at += HEAD.size
    size = -(-count * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little").reshape(count, width)
    ids = bits @ (np.uint64(1) << np.arange(width, dtype=np.uint64)) if width else np.zeros(count, np.uint64)
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    ids[places] += np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions).astype(np.uint64) << np.uint64(width)
    return (ids + np.uint64(least)).astype("<u4")


def pack_ids(ids: np.ndarray, percentile: float = 99, block: int = BLOCK) -> tuple[bytes, list[int]]:
    """All blocks of a document, back to back, and where each begins."""
    blocks = [pack_block(ids[i:i + block], percentile) for i in range(0, len(ids), block)]
    return b"".join(blocks), [0, *np.cumsum([len(b) for b in blocks])[:-1].tolist()]


def read_ids(data: bytes, block_at: list[int], start: int, stop: int, block: int = BLOCK) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a document, from the blocks that hold them."""
    first = start // block
    found = [unpack_block(data, at) for at in block_at[first:-(-stop // block)]]
    return np.concatenate(found or [np.zeros(0, "<u4")])[start - first * block:stop - first * block]


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str, end_id: int = 2, percentile: float = 99,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each with ``end_id`` after it, below ``path``, which must not exist.

    Documents come in ascending order of ``doc_id``, null ids first; rows that repeat an id
    are documents of their own.  A null text counts as empty and has the end mark only.
    Ranges of ids are sorted and encoded independently, one file each; only one row per file is added up afterwards.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, before = encoder(tokenizer_dir).encode_to_numpy, 0
        for batch in batches:
            for at in range(0, len(batch), 256):  # bounds what is held besides the texts
                part = batch.slice(at, 256)
                starts, counts, data, places = [], [], [], []
                for value in part.column(2):
                    ids = np.append(encode_text(value.as_py() or "", allowed_special="all"), np.uint32(end_id))
                    packed, block_at = pack_ids(ids, percentile)
                    for column, cell in ((starts, before), (counts, len(ids)), (data, packed), (places, block_at)):
                        column.append(cell)
                    before += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(data, pa.binary()), pa.array(places, pa.list_(pa.int64()))],
                    names=["file", "doc_id", "start", "n_tokens", "data", "block_at"])

    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("file"), "doc_id", "text"))
    kind = ordered.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encode, f"file int, doc_id {kind}, start bigint, n_tokens bigint, data binary, block_at array<bigint>")
     .write.parquet(f"{path}/tokens"))
    sizes = docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, data, block_at``; ``start`` counts the ids of all documents before this one."""
    tokens, files = (spark.read.parquet(f"{path}/{name}") for name in ("tokens", "files"))
    # One row per file, whatever the number of documents.
    return (tokens.join(F.broadcast(files.select("file", "before")), "file")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "data", "block_at"))


def token_ids(data: Column, block_at: Column) -> Column:
    """All ids of a document as little-endian unsigned 32-bit integers."""
    @F.arrow_udf(BinaryType())
    def unpack(data: pa.Array, block_at: pa.Array) -> pa.Array:
        return pa.array((b"".join(unpack_block(d.as_py(), at).tobytes() for at in places.as_py())
                         for d, places in zip(data, block_at, strict=True)), pa.binary())

    return unpack(data, block_at)


def document_token_files(spark: SparkSession, folder: str, path: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and say, from these, where each lies and what its ids' checksum is.

    ``path`` defaults to a new folder below the shared one, ``tokenizer_dir`` to the folder that TOKENIZER_DIR names.
    """
    path = path or scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32(token_ids(F.col("data"), F.col("block_at"))).alias("ids_crc32"))

"""Packing of documents into training sequences by powers of two.

A document of L tokens is cut into pieces whose lengths are powers of two (the
binary digits of L, the top ones as full sequences).  Each piece is a sequence of its
own, so no sequence mixes documents or needs padding, and batches are drawn from
buckets of equal length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import slices, utf8
from millrace.sources.tables import read_table

# The split pattern of the byte-level BPE vocabulary and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
RANKS = "byte_bpe_50k.tiktoken"
PIECE = "start bigint, length bigint, ids binary, doc_tokens bigint"


@lru_cache(maxsize=2)
def encoder(tokenizer_dir: str):
    """The byte-level BPE encoder, loaded once per Python worker."""
    import tiktoken

    with open(f"{tokenizer_dir}/{RANKS}", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str, longest: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document's tokens are those of its whole text and then ``end_id``; a null or
    empty text has that one token.  ``ids`` holds the piece's tokens as little-endian
    unsigned 32-bit integers.  ``longest`` must be a power of two.  Rows are packed one
    by one, repeated and null ids included; other columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).encode_to_numpy
        for batch in batches:
            _, offsets = utf8(batch.column(1))
            for a, b in slices(offsets, 1 << 22):
                rows, starts, lengths, ids, totals = [], [], [], [], []
                for row, value in enumerate(batch.column(1)[a:b].to_pylist(), a):
                    tokens = np.append(encode(value or "", allowed_special="all"), end_id).astype("<u4").tobytes()
                    at = 0
                    for length in piece_lengths(len(tokens) // 4, longest):
                        rows.append(row)
                        starts.append(at)
                        lengths.append(length)
                        ids.append(tokens[4 * at:4 * (at + length)])
                        totals.append(len(tokens) // 4)
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                    names=["id", "start", "length", "ids", "doc_tokens"])

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    pieces = source.mapInArrow(pack, f"id {source.schema['id'].dataType.simpleString()}, {PIECE}")
    return pieces.select(F.col("id").alias(doc_id), "start", "length", "ids", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write one folder per sequence length below ``path``; fails if ``path`` exists."""
    pieces.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

"""Documents that contain passages of a benchmark.

Windows of a document's words are fingerprinted with SimHash and looked up in a multi-index
of the fingerprints of overlapping windows of the benchmark's items: four blocks of 16 bits, of
which at least one is within one bit when the whole differs by up to seven, so every fingerprint
within that radius is found.  Around each hit, the run of words most similar to the item is
then found exactly by weighted word shingles, whatever its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from millrace.llm.words import Words, shingles, slices, split_words, utf8
from millrace.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 7             # bits; four blocks guarantee it at one bit each
LONGEST_WINDOW = 255   # words
PART = 0.4             # of an item; a gap, addition or change in one place leaves such a part at one end whole
GROWTH = 1.35          # between window sizes
ITEMS_AT_ONCE = 20_000
MATCH = StructType([StructField("item", LongType()), StructField("start_word", LongType()),
                    StructField("n_words", LongType()), StructField("similarity", DoubleType())])


def window_sizes() -> list[int]:
    sizes = [1]
    while sizes[-1] < LONGEST_WINDOW:
        sizes.append(min(LONGEST_WINDOW, max(sizes[-1] + 1, int(sizes[-1] * GROWTH))))
    return sizes


def simhashes(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the SimHash of every window of that many words."""
    # counts[k] holds the set bits of each 2**k words; other sizes add up such runs.
    counts = [np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)]
    for size in sizes:
        n = len(hashes) - size + 1
        if n < 1:
            continue
        while 1 << len(counts) <= size:
            half = 1 << len(counts) - 1
            counts.append(counts[-1][:-half] + counts[-1][half:])
        total, at = None, 0
        for k in range(size.bit_length() - 1, -1, -1):
            if size >> k & 1:
                run = counts[k][at:at + n]
                total = run if total is None else total + run
                at += 1 << k
        yield size, np.packbits(total > size // 2, axis=1).view(np.uint64)[:, 0]


class Block(NamedTuple):
    """One 16-bit block of the index: which values are near an entry, and to which entries."""

    near: np.ndarray
    values: np.ndarray
    entries: np.ndarray


class SizeIndex(NamedTuple):
    """Fingerprints of all items that one window size serves."""

    prints: np.ndarray
    item: np.ndarray
    shift: np.ndarray   # from the window's first word back to the item's
    blocks: list[Block]


class Benchmark:
    """Fingerprint index and shingles of benchmark texts."""

    def __init__(self, texts: list[str | None], shared: dict[int, int] | None = None) -> None:
        """``shared`` has the number of items for each shingle that several hold; without it, ``texts`` are counted."""
        self.words = split_words(*utf8(pa.array(texts, pa.string())))
        runs, first = shingles(self.words, SHINGLE)
        self.shingles = [Counter(runs[a:b].tolist()) for a, b in zip(first, first[1:], strict=False)]
        # A phrase that many items share says less about any of them.
        held = Counter(k for s in self.shingles for k in s) if shared is None else shared
        self.weight = {k: 1 / held.get(k, 1) for s in self.shingles for k in s}
        entries: dict[int, list[tuple[int, int, int]]] = {}
        sizes = window_sizes()
        for item, (a, b) in enumerate(zip(self.words.first, self.words.first[1:], strict=False)):
            if b > a:
                whole = max(s for s in sizes if s <= b - a)
                part = max(s for s in sizes if s <= max(SHINGLE, PART * (b - a)))
                places = {(whole, 0), (whole, b - a - whole)}
                if b - a > 2 * SHINGLE - 2:  # in shorter items, each change costs too much
                    places |= {(part, shift) for shift in (*range(0, b - a - part, max(1, part // 2)), b - a - part)}
                prints = dict(simhashes(self.words.hashes[a:b], sorted({whole, part} if b - a >= part else {whole})))
                for size, shift in places:
                    entries.setdefault(size, []).append((int(prints[size][shift]), item, int(shift)))
        self.index = {size: self._index(rows) for size, rows in entries.items()}

    @staticmethod
    def _index(rows: list[tuple[int, int, int]]) -> SizeIndex:
        prints = np.array([r[0] for r in rows], np.uint64)
        flips = np.array([0] + [1 << b for b in range(16)], np.uint16)
        blocks = []
        for b in range(4):
            values = (prints.view(np.uint16).reshape(-1, 4)[:, b][:, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            near = np.zeros(1 << 16, bool)
            near[values] = True
            blocks.append(Block(near, values[order], order // len(flips)))
        return SizeIndex(prints, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), blocks)

    def candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """Text, item and the item's expected first word for every window of a text that is within the radius."""
        found = set()
        for size, prints in simhashes(words.hashes, sorted(self.index)):
            index = self.index[size]
            parts = prints.view(np.uint16).reshape(-1, 4)
            for b, block in enumerate(index.blocks):
                at = np.flatnonzero(block.near[parts[:, b]])
                low = np.searchsorted(block.values, parts[at, b])
                n = np.searchsorted(block.values, parts[at, b], "right") - low
                entry = block.entries[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                at = np.repeat(at, n)
                text = np.searchsorted(words.first, at, "right") - 1
                close = (np.bitwise_count(prints[at] ^ index.prints[entry]) <= RADIUS) & (at + size <= words.first[text + 1])
                found.update(zip(text[close].tolist(), index.item[entry[close]].tolist(),
                                 (at[close] - index.shift[entry[close]]).tolist(), strict=True))
        return found

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int, float]]]:
        """Matches by text: item, first word, words and similarity; the best place for each item."""
        words = split_words(data, offsets)
        out: dict[int, dict[int, tuple[int, int, int, float]]] = {}
        last = (-1, -1, 0)
        for text, item, at in sorted(self.candidates(words)):
            length = int(self.words.first[item + 1] - self.words.first[item])
            room = length // 3 if length >= SHINGLE else 0
            best = out.get(text, {}).get(item)
            if best and best[3] == 1 or (text, item) == last[:2] and at - last[2] <= room // 2:
                continue
            last = (text, item, at)
            # The places passed over after this one need their room too.
            start = max(at - room, int(words.first[text]))
            end = min(at + length + room + room // 2, int(words.first[text + 1]))
            first, n, likeness = self.best_run(item, words.hashes[start:end])
            if likeness >= SIMILARITY and (best is None or likeness > best[3]):
                out.setdefault(text, {})[item] = (item, start + first - int(words.first[text]), n, likeness)
        return {text: list(items.values()) for text, items in out.items()}

    def best_run(self, item: int, hashes: np.ndarray) -> tuple[int, int, float]:
        """First word, words and weighted Jaccard similarity of the run whose shingles are most like the item's.

        Shingles that the item lacks weigh as much as its own do on average.  Items shorter than a
        shingle are only like themselves.
        """
        own = self.words.hashes[self.words.first[item]:self.words.first[item + 1]]
        if len(own) < SHINGLE or len(hashes) < SHINGLE:
            return 0, len(own), float(np.array_equal(own, hashes))
        runs, _ = shingles(Words(hashes, np.array([0, len(hashes)]), hashes, hashes), SHINGLE)
        there, weight = self.shingles[item], self.weight
        total = sum(n * weight[k] for k, n in there.items())
        keys = runs.tolist()
        inside = np.array([k in there for k in keys])
        foreign = total / there.total()
        weights = np.array([weight[k] if k in there else foreign for k in keys])
        # A shingle counts as shared unless the run already has as many as the item: from ``full`` on.
        full, places = np.full(len(keys), -1), {}
        for i in np.flatnonzero(inside).tolist():
            before = places.setdefault(keys[i], [])
            before.append(i)
            if len(before) > there[keys[i]]:
                full[i] = before[-1 - there[keys[i]]]
        shared, best = np.where(inside, weights, 0), (0, 0, 0.0)
        rest = np.cumsum(shared[::-1])[::-1]
        for i in np.flatnonzero(inside & (rest >= (SIMILARITY - 1e-9) * total)).tolist():
            both = np.cumsum(np.where(full[i:] < i, shared[i:], 0))
            likeness = both / (np.cumsum(weights[i:]) + total - both)
            end = int(np.argmax(likeness))
            if likeness[end] > best[2] + 1e-9:
                best = (i, end + SHINGLE, round(float(likeness[end]), 9))
        return best


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                           name: str = "matches") -> DataFrame:
    """``docs`` with an array of the benchmark items found in each text; no shuffle.

    An element holds ``item, start_word, n_words, similarity``.  Whole texts are searched
    for runs of words, of any length, with a weighted 5-word-shingle similarity of 0.8 or more to an
    item.  Null or empty texts and items match nothing.  The benchmark is broadcast in
    parts of 20,000 items, each searched in turn, so its size is bounded; how many items
    share a shingle is counted over all parts.
    """
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.col("text").cast("string").alias("text")).distinct()
    n_parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(n_parts))
    found, shared = [], None
    if n_parts > 1:
        runs = items.select(part.alias("part"), F.explode(_item_shingles("text")).alias("run"))
        held = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        held = runs.distinct().join(held, "run").select("part", "run", "n").checkpoint()
    for i in range(n_parts):
        if n_parts > 1:
            shared = {r.run & (1 << 64) - 1: r.n for r in held.where(F.col("part") == i).collect()}
        rows = sorted(items.where(part == i).collect(), key=lambda r: (r.id is None, r.id or 0, r.text or ""))
        found.append(_searcher(docs.sparkSession, [r.id for r in rows], [r.text for r in rows], shared)(F.col(text).cast("string")))
    return docs.withColumn(name, F.concat(*found))


@F.arrow_udf(ArrayType(LongType()))
def _item_shingles(column: pa.Array) -> pa.Array:
    """The different shingles of each text."""
    runs, first = shingles(split_words(*utf8(column)), SHINGLE)
    return pa.array([np.unique(runs[a:b]).view(np.int64) for a, b in zip(first, first[1:], strict=False)], pa.list_(pa.int64()))


def _searcher(spark: SparkSession, ids: list[int | None], texts: list[str | None], held: dict[int, int] | None):
    shared = spark.sparkContext.broadcast((ids, Benchmark(texts, held)))

    @F.arrow_udf(ArrayType(MATCH))
    def search(column: pa.Array) -> pa.Array:
        names, benchmark = shared.value
        data, offsets = utf8(column)
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for a, b in slices(offsets, 1 << 17):
            for text, hits in benchmark.matches(data[offsets[a]:offsets[b]], offsets[a:b + 1]).items():
                out[a + text] = [dict(zip(MATCH.names, (names[h[0]], *h[1:]), strict=True)) for h in hits]
        kind = pa.struct([("item", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = with_benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return (hits.select("doc_id", F.explode("matches").alias("m"))
            .select("doc_id", F.col("m.item").alias("item_id"), "m.start_word", "m.n_words", "m.similarity"))

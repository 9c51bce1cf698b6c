"""Exact join of near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets of similar size whose similarity reaches the threshold differ in at most D
elements.  The universe of shingle hashes is split into more than D segments, so some
segment holds the same subset in both sets, and hashing each segment's subset finds
the pair.  Sets for which too many segments are empty are indexed once more, with half as many
segments and the neighbourhood of each subset under one deletion; a size band's number
of segments is the one with the least expected index entries.

Sets that share a signature are not paired with each other.  Each group has a
centre, the set that shares most signatures, and its members are compared with the centre exactly.
Two members can only be linked beside the centre if they share a rare part of their
differences from it, so those pairs are looked up by these differences, and most that differ
too much are recognised by parity bits before any text is fetched.  All comparisons are exact, and the number of rows follows the number of sets, not of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from millrace.llm.words import mix, shingles, slices, split_words, utf8
from millrace.session import released_shuffles
from millrace.sources.tables import read_table

PARITIES = 4  # 64-bit words of parity bits; they tell pairs apart that may differ in up to about 100 elements
SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0], np.uint64)


class Sets(NamedTuple):
    """Distinct shingle hashes of many texts, sorted within each."""

    elements: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.sizes)

    def identity(self) -> np.ndarray:
        """A 64-bit hash of each whole set; 0 for empty sets."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.elements ^ SEEDS[0]))])
        return mix(total[self.first[1:]] - total[self.first[:-1]] + self.sizes.astype(np.uint64)) * (self.sizes > 0)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> Sets:
    """The set of ``k``-word shingles of each text."""
    runs, first = shingles(split_words(data, offsets), k)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return Sets(runs[new], np.searchsorted(owner[new], np.arange(len(first))))


class Band(NamedTuple):
    """Sizes that are indexed together, and into how many segments."""

    low: int
    high: int
    differences: int    # most elements in which a similar pair differs
    segments: int       # for whole subsets
    wide_segments: int  # for subsets and their one-deletion neighbourhoods


class Threshold(NamedTuple):
    """Similarity of at least ``over / under`` (whole numbers, so comparisons are exact)."""

    over: int
    under: int = 100

    def links(self, both: np.ndarray, either: np.ndarray) -> np.ndarray:
        return self.under * both >= self.over * either

    def differences(self, sizes: np.ndarray) -> np.ndarray:
        """Most elements in which two linked sets of this total size differ."""
        return (self.under - self.over) * sizes // (self.under + self.over)

    def spare(self, sizes: np.ndarray, high: int | np.ndarray, segments: int | np.ndarray) -> np.ndarray:
        """How many segments of a set may be empty: fewer than stay equal in every linked set of up to ``high`` elements."""
        return segments - 1 - self.differences(sizes + np.minimum(sizes * self.under // self.over, high))


@lru_cache(maxsize=1024)
def band_from(threshold: Threshold, low: int) -> Band:
    """The band whose least size is ``low``, with the number of segments that costs least.

    It spans twice the ratio of sizes that similar sets can have, so that only its larger
    half is indexed in the next band as well.
    """
    high = low * threshold.under ** 2 // threshold.over ** 2
    most = int(threshold.differences(2 * high))
    best, segments = (math.inf, 0), most + 1
    while segments <= 2 * most + 2:
        again = 0.0  # largest share of sets of one size that need the second index
        for size in (low * threshold.over // threshold.under + 1, low, high):
            empty = segments * math.exp(-size / segments)  # expected; the number is near to normal
            above = threshold.spare(size, high, segments) + 0.5 - empty
            again = max(again, math.erfc(above / math.sqrt(2 * empty)) / 2)
        best = min(best, (segments + again * (low + most / 2), segments))
        if again < 1e-4:
            break
        segments += 1 + (segments - most) // 16
    return Band(low, high, most, best[1], most // 2 + 1)


def bands(threshold: Threshold, largest: int) -> list[Band]:
    """Size bands up to ``largest`` and one more; similar sets lie in one band or in two neighbouring ones."""
    out = [band_from(threshold, 1)]
    while len(out) < 2 or out[-2].high < largest:
        out.append(band_from(threshold, out[-1].high + 1))
    return out


def signatures(sets: Sets, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and their owners: any two different similar sets share at least one."""
    sizes = sets.sizes
    table = bands(threshold, int(sizes.max(initial=1)))
    values = np.array(table, np.int64)
    own = np.searchsorted(values[:, 0], sizes, "right") - 1
    found, owners = [], []
    for step in (0, 1):  # a set meets larger ones in the next band
        band = np.minimum(own + step, len(table) - 1)
        low, high, most, segments, wide = values[band].T
        reach = (sizes > 0) & (most > 0) & ((step == 0) | (sizes * threshold.under // threshold.over >= low))
        chosen = _subsets(sets, np.flatnonzero(reach), segments, band, 1, found, owners, 0)
        again = np.flatnonzero(reach)[chosen > threshold.spare(sizes, high, segments)[reach]]
        chosen = _subsets(sets, again, wide, band, 2, found, owners, 1)
        _subsets(sets, again[chosen > 0], sizes, band, 3, found, owners, 2)
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([np.zeros(0, np.int64), *owners])


def _subsets(sets: Sets, chosen: np.ndarray, segments: np.ndarray, band: np.ndarray, level: int,
             found: list, owners: list, least: int) -> np.ndarray:
    """Add the signatures of some sets; returns how many segments of each hold at most ``least`` elements.

    Level 1 hashes each segment's subset, level 2 also the subset without each of its elements,
    level 3 every element on its own.
    """
    sizes = sets.sizes[chosen]
    if not len(chosen):
        return np.zeros(0, np.int64)
    owner = np.repeat(chosen, sizes)
    at = np.arange(len(owner)) + np.repeat(sets.first[chosen] - np.cumsum(sizes) + sizes, sizes)
    tag = mix(band.astype(np.uint64) * np.uint64(8) + np.uint64(level))
    elements = sets.elements[at]
    values = mix(elements ^ SEEDS[1])
    if level == 3:
        found.append(mix(values + tag[owner]))
        owners.append(owner)
        return np.zeros(len(chosen), np.int64)
    n = segments[chosen]
    start = np.cumsum(n) - n
    within = ((mix(elements ^ (SEEDS[2] + np.uint64(level))) >> np.uint64(40)) * np.repeat(n, sizes).astype(np.uint64)
              >> np.uint64(24)).astype(np.int64)
    segment = within + np.repeat(start, sizes)
    total = np.zeros(n.sum(), np.uint64)
    np.add.at(total, segment, values)
    count = np.bincount(segment, minlength=len(total))
    of = np.repeat(chosen, n)
    salt = tag[of] + mix((np.arange(len(total)) - np.repeat(start, n)).astype(np.uint64))
    full = count > 0
    found.append(mix(total[full] + salt[full]))
    owners.append(of[full])
    if level == 2:
        more = count[segment] > 1
        found.append(mix(total[segment[more]] - values[more] + salt[segment[more]]))
        owners.append(owner[more])
    return np.add.reduceat((count <= least).astype(np.int64), start)


def parity_bits(elements: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls on each bit.

    Two sets of distinct elements differ in at least as many elements as their parity bits do.
    """
    at = (mix(elements ^ SEEDS[0]) >> np.uint64(32)) % np.uint64(64 * PARITIES)
    odd = np.bincount(at.astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _identified(docs: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    """``doc, size, node``: number of shingles and hash of the whole set of each document."""
    kind = StructType([StructField("size", LongType()), StructField("node", LongType())])

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        sizes, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in slices(offsets):
            sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1], k)
            sizes.append(sets.sizes)
            nodes.append(sets.identity().view(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(nodes))], ["size", "node"])

    return (docs.select(F.col(doc_id).alias("doc"), identify(F.col(text).cast("string")).alias("_set"))
            .select("doc", "_set.size", "_set.node"))


class SharedGroups:
    """Takes rows sorted by signature and node, in batches, and gives those of groups not met before."""

    HELD = 10_000           # rows of an unfinished group that are kept; a larger group is passed on as it comes
    REMEMBERED = 1 << 21    # places for groups met before (16 MB); one that lost its place is passed on again, which only costs time

    def __init__(self) -> None:
        self.seen = np.zeros(self.REMEMBERED, np.uint64)
        self.signature = self.node = np.zeros(0, np.int64)  # of the unfinished group
        self.flowing = False  # the unfinished group is being passed on; its last row is held, but already given

    def add(self, signature: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        """Rows of the groups that this batch completes."""
        signature, node = np.append(self.signature, signature), np.append(self.node, node)
        new = np.ones(len(node), bool)
        new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
        signature, node = signature[new], node[new]
        cut = int(np.searchsorted(signature, signature[-1])) if len(signature) else 0
        if len(signature) - cut <= self.HELD and not (self.flowing and cut == 0):
            out = self._given(signature[:cut], node[:cut], self.flowing)
            self.signature, self.node, self.flowing = signature[cut:], node[cut:], False
            return out
        done = self._given(signature[:cut], node[:cut], self.flowing)
        begun = int(self.flowing and cut == 0)
        self.signature, self.node, self.flowing = signature[-1:], node[-1:], True
        return pa.concat_batches([done, self._rows(signature[cut + begun:], node[cut + begun:])])

    def end(self) -> pa.RecordBatch:
        """Rows of the last group."""
        return self._given(self.signature, self.node, self.flowing)

    def _given(self, signature: np.ndarray, node: np.ndarray, flowing: bool) -> pa.RecordBatch:
        if not len(node):
            return self._rows(signature, node)
        start = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        count = np.diff(np.append(start, len(node)))
        keep = count > 1
        keep[0] |= flowing
        names = np.add.reduceat(mix(node.view(np.uint64) ^ SEEDS[0]), start)
        groups = np.flatnonzero(keep)[int(flowing):]
        names = names[groups] | np.uint64(1)  # an empty place is 0
        place = names % np.uint64(self.REMEMBERED)
        keep[groups] = False
        keep[groups[np.unique(names, return_index=True)[1]]] = True
        keep[groups] &= self.seen[place] != names
        self.seen[place] = names
        two = keep & (count == 2)
        two[0] &= not flowing
        rows = np.repeat(keep & ~two, count)
        rows[0] &= not flowing
        return pa.concat_batches([self._rows(signature[rows], node[rows]),
                                  self._rows(signature[start[two]], node[start[two] + 1], node[start[two]])])

    @staticmethod
    def _rows(signature: np.ndarray, node: np.ndarray, partner: np.ndarray | None = None) -> pa.RecordBatch:
        other = pa.nulls(len(node), pa.int64()) if partner is None else pa.array(partner)
        return pa.RecordBatch.from_arrays([pa.array(signature), pa.array(node), other], names=["signature", "node", "partner"])


def _shared_signatures(docs: DataFrame, k: int, threshold: Threshold, text: str) -> DataFrame:
    """``signature, node, partner`` of the signatures that at least two different sets have.

    If only two sets have it there is one row, which names the other as ``partner``.  Signatures that
    the same sets share tell nothing new, so each task passes on one of them.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets are indexed once per task
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in slices(offsets):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1], k)
                nodes = sets.identity()
                new = []
                for i, node in enumerate(nodes.tolist()):
                    if node not in seen:
                        seen.add(node)
                        new.append(i)
                keep = np.zeros(len(nodes), bool)
                keep[new] = True
                sizes = np.where(keep, sets.sizes, 0)
                sets = Sets(sets.elements[keep[sets.owner]], np.concatenate([[0], np.cumsum(sizes)]))
                found, owner = signatures(sets, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(nodes[owner].view(np.int64))],
                                                 names=["signature", "node"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = SharedGroups()
        for batch in batches:
            yield groups.add(*(c.to_numpy() for c in batch.columns))
        yield groups.end()

    schema = "signature bigint, node bigint"
    return (docs.select(F.col(text).cast("string")).mapInArrow(index, schema)
            .repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(shared, schema + ", partner bigint"))


MARKS = 1 << 24  # bits of a table that tells which hashes are wanted: 2 MB, whatever their number


def _marked(hashes: DataFrame) -> Broadcast:
    """A table of bits in which the last bits of each hash in the only column of ``hashes`` are marked."""
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit(MARKS - 1))
    marks = (hashes.select(place.alias("at")).groupBy(F.floor(F.col("at") / 8).alias("byte"))
             .agg(F.bit_or(F.expr("shiftleft(1, int(at % 8))")).alias("mark")).toArrow())
    table = np.zeros(MARKS // 8, np.uint8)
    table[marks["byte"].to_numpy()] = marks["mark"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table)


def _maybe_in(marks: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that were not marked; joins with the wanted ones then move few rows in vain."""
    at = hashes & (MARKS - 1)
    return (marks.value[at >> 3] >> (at & 7) & 1).astype(bool)


def _texts_of(docs: DataFrame, k: int, nodes: DataFrame, text: str) -> DataFrame:
    """``node, text``: one text for each set in ``nodes``.

    Ids may repeat or be null, so texts are told apart by their sets, which are hashed again in the
    same pass that picks the texts.
    """
    marks = _marked(nodes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()  # equal sets need one text per task
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in slices(offsets):
                node = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1], k).identity().view(np.int64)
                node, at = np.unique(node, return_index=True)
                new = [i for i in np.flatnonzero(_maybe_in(marks, node)).tolist() if int(node[i]) not in given]
                given.update(node[new].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(node[new]), batch.column(0).take(pa.array(a + at[new], pa.int64()))], names=["node", "text"])

    return (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(find, "node bigint, text string")
            .join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def _compared(pairs: DataFrame, texts: DataFrame, k: int, threshold: Threshold) -> DataFrame:
    """Compare the sets of ``centre, node`` pairs: adds ``linked``, ``traits`` and ``n_any``.

    Two members of a centre's group that are linked, although one is not linked to the centre, must
    differ from the centre in much the same way.  ``traits`` are the first of a member's differences
    in a fixed order (elements the centre lacks come first, as they are rarer), hashed
    with the centre, and as many as such a pair needs to have one in common.  A member that is
    compared with a lone one needs the first ``n_any`` only.  ``size`` and ``parities`` describe the
    member's set.  All four are null without ``others`` in the group.
    """
    kind = StructType([StructField("linked", LongType()), StructField("n_any", LongType()),
                       StructField("traits", ArrayType(LongType())), StructField("size", LongType()),
                       StructField("parities", ArrayType(LongType()))])

    @F.arrow_udf(kind)
    def compare(centre_ids: pa.Array, centres: pa.Array, texts: pa.Array, others: pa.Array) -> pa.Array:
        last, centre, out = None, np.zeros(0, np.uint64), []
        for at, (name, more) in enumerate(zip(centre_ids.to_pylist(), others.to_pylist(), strict=True)):
            if name != last:
                last, centre = name, shingle_sets(*utf8(centres[at:at + 1]), k).elements
            own = shingle_sets(*utf8(texts[at:at + 1]), k).elements
            both = len(np.intersect1d(centre, own, assume_unique=True))
            linked = int(threshold.links(both, len(centre) + len(own) - both))
            if more:
                differences = np.concatenate([np.setdiff1d(own, centre, assume_unique=True),
                                              np.setdiff1d(centre, own, assume_unique=True)])
                n_lone, n_any = trait_counts(len(differences), len(own), len(centre), threshold)
                salt = mix(np.array([name], np.int64).view(np.uint64))
                traits = mix(differences[:n_any if linked else n_lone] ^ salt)
                out.append((linked, n_any, traits.view(np.int64), len(own), parity_bits(own)))
            else:
                out.append((linked, None, None, None, None))
        columns = list(zip(*out, strict=True)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], kind.names)

    centre_texts = texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text"))
    return (pairs.join(texts, "node").join(centre_texts, "centre")
            .select("centre", "node", compare("centre", "centre_text", "text", "others").alias("_c"))
            .select("centre", "node", "_c.*"))


def trait_counts(differences: int, size: int, centre_size: int, threshold: Threshold) -> tuple[int, int]:
    """How many differences a lone member, and any member, must show so that no link beside the centre is missed.

    If two members differ from the centre by m and n elements and from each other by at most D,
    they have at least (m + n - D) / 2 of these differences in common, and m - n is at most D.  Sets
    with c of their x and y elements in common share one of the first x - c + 1 and y - c + 1 in any order.
    """
    most = int(threshold.differences(np.int64(size + size * threshold.under // threshold.over)))
    n_lone = min(differences, most + 1)
    larger = max(0, size - centre_size) * (threshold.under - threshold.over) / (threshold.under + threshold.over)
    return n_lone, min(n_lone, differences - max(0, math.floor((differences - larger) / 2)) + 1)


def _beside_centre(compared: DataFrame, threshold: Threshold) -> DataFrame:
    """Pairs ``centre, node`` of members that may be linked although one is not linked to their centre.

    Pairs whose sizes or parity bits already differ by more than linked sets can are left out.  Most
    traits belong to one member alone and are dropped before the join moves them.
    """
    traits = compared.select("node", "linked", "n_any", "size", *(F.col("parities")[i].alias(f"p{i}") for i in range(PARITIES)),
                             F.posexplode("traits").alias("at", "trait"))
    several = traits.groupBy("trait").count().where("count > 1")
    marks = _marked(several.select("trait"))

    @F.arrow_udf(BooleanType())
    def shared(trait: pa.Array) -> pa.Array:
        return pa.array(_maybe_in(marks, trait.to_numpy()))

    traits = traits.where(shared("trait"))
    lone, members = traits.where("linked = 0").alias("a"), traits.where("at < n_any").alias("b")
    most = F.expr(f"{threshold.under - threshold.over} * (a.size + b.size) div {threshold.under + threshold.over}")
    apart = sum((F.bit_count(F.col(f"a.p{i}").bitwiseXOR(F.col(f"b.p{i}"))) for i in range(PARITIES)), F.lit(0))
    return (lone.join(members, (F.col("a.trait") == F.col("b.trait")) & (F.col("a.node") != F.col("b.node"))
                      & (F.abs(F.col("a.size") - F.col("b.size")) <= most) & (apart <= most))
            .select(F.least("a.node", "b.node").alias("centre"), F.greatest("a.node", "b.node").alias("node")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``a, b`` edges; the component is its least node.

    Nodes hand the least neighbour they know to their larger and then to their smaller
    neighbours until nothing changes; each round is checkpointed.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges_large = larger.where("a != b").distinct()
        below = edges_large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (edges_large.join(below, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(below.select("a", F.col("m").alias("b"))))
        after = smaller.where("a != b").distinct().checkpoint()
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = after


def similar_documents(docs: DataFrame, k: int = 5, threshold: Threshold = Threshold(80),
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``; links are exact.

    Documents link when the Jaccard similarity of their sets of ``k``-word shingles reaches the
    threshold; a component is all documents that links connect, named by its least
    ``doc_id`` (null ids only name a component that has no other).  A text with fewer
    words has one shingle of them all; null, empty and blank texts have none and link with
    nothing.  Rows that repeat an id are documents of their own.
    """
    with released_shuffles(docs.sparkSession):
        table = _identified(docs, k, doc_id, text).checkpoint()
        shared = _shared_signatures(docs, k, threshold, text).checkpoint()
        members = shared.where("partner IS NULL").select("signature", "node")
        sizes = members.groupBy("signature").count()  # at least 3
        weight = members.join(sizes, "signature").groupBy("node").agg(F.sum("count").alias("weight"))
        centres = (members.join(weight, "node").groupBy("signature")
                   .agg(F.max(F.struct("weight", "node")).alias("_best"))
                   .select("signature", F.col("_best.node").alias("centre")))
        pairs = (members.join(centres, "signature").where("node != centre").select("centre", "node", F.lit(True).alias("others"))
                 .union(shared.where("partner IS NOT NULL").select("partner", "node", F.lit(False)))
                 .groupBy("centre", "node").agg(F.max("others").alias("others")).checkpoint())

        involved = pairs.select("node").union(pairs.select("centre")).distinct().checkpoint()
        texts = _texts_of(docs, k, involved, text).checkpoint()
        compared = _compared(pairs, texts, k, threshold).checkpoint()
        beside = _compared(_beside_centre(compared, threshold).withColumn("others", F.lit(False)), texts, k, threshold)
        links = (compared.select("centre", "node", "linked").union(beside.select("centre", "node", "linked"))
                 .where("linked = 1").select(F.col("centre").alias("a"), F.col("node").alias("b")))
        component = connected_components(links)
    labelled = (table.join(component, "node", "left")
                .withColumn("_group", F.coalesce("component", "node")))
    names = labelled.where("size > 0").groupBy("_group").agg(F.min("doc").alias("_name"))
    return (labelled.join(names, "_group", "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("_name")).otherwise(F.col("doc")).alias("component_id")))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles have a similarity of 0.85 or more."""
    return similar_documents(read_table(spark, folder, "documents"), k=4, threshold=Threshold(85))

"""Passages that repeat across a corpus: every occurrence but the first, wherever in a line it begins.

The units compared are runs of ``min_words`` words, in lower case and without regard to white space.
Moving every unit by itself would take as many rows as there are words.  So short runs, chosen by
their own hash so that every unit holds one, are counted first.  Only units whose short run repeats
are compared over the whole corpus, and those around one short run travel together.  The
occurrence that ranks first is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.words import Words, shingles, slices, split_words, utf8
from millrace.sources.tables import read_table

FREQUENT = 10_000  # places of one short run that a task may compare by itself


def units_of(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every unit of ``min_words`` words: its first word, that of its chosen run, and hashes of runs by first word.

    Of all short runs within a unit the one of least hash is chosen, so equal units choose equal ones,
    and neighbouring units mostly the same one.
    """
    size = max(1, min_words * 3 // 10)
    width = min_words - size + 1
    runs, _ = shingles(Words(words.hashes, np.array([0, len(words.hashes)]), words.starts, words.ends), size)
    if len(runs) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), runs
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero((np.arange(len(text_end)) + min_words <= text_end)[:len(runs) - width + 1])
    return start, start + np.lib.stride_tricks.sliding_window_view(runs, width)[start].argmin(axis=1), runs


def word_begins(data: np.ndarray, words: Words, offsets: np.ndarray) -> np.ndarray:
    """Where each word begins; the first of a line takes the blanks before it along."""
    newline = np.where(data == 10, np.arange(1, len(data) + 1), 0)
    line = np.maximum(np.maximum.accumulate(newline)[words.starts], np.repeat(offsets[:-1], np.diff(words.first)))
    before = np.concatenate([[0], words.ends[:-1]])[:len(words.ends)]
    return np.where(line >= before, line, words.starts)


def repeated_passages(docs: DataFrame, min_words: int = 50, rank: Column | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans to remove: ``doc_id, start, end, kept_doc_id, kept_start`` (character offsets in the texts).

    Every run of ``min_words`` words that an earlier text holds, or the same text before it without
    overlap, is removed; runs that overlap make one span, which names where its first run stays.  Texts are
    ordered by ``rank`` (``doc_id`` if not given; nulls first), then by id.  Words are separated by white space; case
    does not count.  A span that begins with a line takes its indentation along.  Rows that repeat an id with the same text are one document; null
    texts and those with fewer words have no spans.

    Units around a short run with up to ``FREQUENT`` places are compared in one task.  For others partial minima
    are joined back, once for all equal stretches of a document, so a passage found everywhere is never gathered.
    """
    source = docs.select((F.col(doc_id) if rank is None else rank).alias("rank"), F.col(doc_id).alias("doc"),
                         F.col(text).cast("string").alias("text"))
    # A few letters become two in lower case, which would move all offsets behind them.
    lower = F.lower("text")
    source = source.withColumn("text", F.when(F.length(lower) == F.length("text"), lower).otherwise(F.col("text"))).withColumn("row", F.xxhash64("doc", "text"))
    kinds = {c: source.schema[c].dataType.simpleString() for c in ("rank", "doc")}

    def short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets, 1 << 18):
                words = split_words(data[offsets[a]:offsets[b]], offsets[a:b + 1])
                _, chosen, runs = units_of(words, min_words)
                at = np.unique(chosen)
                of = np.searchsorted(words.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of + a)), pa.array(at - words.first[of]), pa.array(runs[at].view(np.int64))],
                                                 names=["row", "at", "run"])

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for a, b in slices(offsets, 1 << 18):
                part = data[offsets[a]:offsets[b]]
                words = split_words(part, offsets[a:b + 1])
                start, chosen, runs = units_of(words, min_words)
                places = batch.column(3).slice(a, b - a)
                again = places.flatten()
                at = again.field("at").to_numpy() + np.repeat(words.first[:-1], places.value_lengths().to_numpy())
                held = np.isin(chosen, at)
                hashes, first = shingles(words, min_words)
                hashes = hashes[np.repeat(np.diff(words.first) >= min_words, np.diff(first))]  # shorter texts have no unit
                start, hashes, chosen = start[held], hashes[held], chosen[held]
                # Units around one short run are neighbours; each of these groups is a row.
                edges = np.flatnonzero(np.diff(chosen, prepend=-1, append=-1)) if len(chosen) else np.zeros(1, np.int64)
                of = np.searchsorted(words.first, chosen[edges[:-1]], "right") - 1
                chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                before = np.repeat(chars[offsets[a:b] - offsets[a]][of], np.diff(edges))
                begins = word_begins(part, words, offsets[a:b + 1] - offsets[a]) if len(part) else words.starts
                begin, end = chars[begins[start]] - before, chars[words.ends[start + min_words - 1]] - before
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(c)) for c in (begin, end, hashes.view(np.int64))]
                keys = [batch.column(c).take(pa.array(of + a)) for c in (0, 1)]
                run = chosen[edges[:-1]]
                frequent = np.isin(run, at[again.field("frequent").to_numpy(zero_copy_only=False)])
                yield pa.RecordBatch.from_arrays([*keys, pa.array(runs[run].view(np.int64)), pa.array(frequent), *lists],
                                                 names=["rank", "doc", "run", "frequent", "starts", "ends", "units"])

    runs = source.select("row", "text").mapInArrow(short_runs, "row bigint, at bigint, run bigint")
    again = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = (runs.join(again, "run").groupBy("row")
              .agg(F.collect_set(F.struct("at", (F.col("n") > FREQUENT).alias("frequent"))).alias("places")))
    found = (source.join(places, "row").select("rank", "doc", "text", "places")
             .mapInArrow(units, f"rank {kinds['rank']}, doc {kinds['doc']}, run bigint, frequent boolean, "
                                "starts array<bigint>, ends array<bigint>, units array<bigint>"))

    def single(groups: DataFrame, last: str = "unit") -> DataFrame:
        zipped = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"), F.col(f"{last}s").alias(last))
        return groups.select("rank", "doc", "run", F.element_at("starts", 1).alias("group"), F.inline(zipped))

    place = F.struct("rank", "doc", "start", "end")
    rare = single(found.where("not frequent").repartition("run"))
    first = F.first(place).over(Window.partitionBy("run", "unit").orderBy("rank", "doc", "start"))
    # Copies of a text, and lines repeated within one, have the same units around a short run: a list of units is
    # looked up once for all of them, and a document takes up what was found once for all places of the list.
    common = (found.where("frequent").groupBy("rank", "doc", "run", "units")
              .agg(F.collect_set(F.struct("starts", "ends")).alias("at")))
    firsts = (single(common.select("*", F.inline("at"))).groupBy("unit").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    # The filter is always true; it keeps this plan equal to the others, so that Spark finds the units only once.
    lists = (common.where(F.size("at") > 0).select("units").distinct().select("units", F.posexplode("units").alias("i", "unit")).join(firsts, "unit")
             .groupBy("units").agg(F.map_from_entries(F.collect_list(F.struct("i", "kept"))).alias("firsts")))
    again = (common.join(lists, "units").withColumn("kepts", F.transform("units", lambda _, i: F.col("firsts")[i]))
             .select("rank", "doc", "run", "kepts", F.inline("at")))
    matched = (rare.withColumn("kept", first).drop("unit")
               .unionByName(single(again, "kept").where("kept IS NOT NULL")))
    # Units around one short run overlap, so what is found of them is one stretch.
    repeats = (matched.where(~(F.col("doc").eqNullSafe(F.col("kept.doc")) & (F.col("start") < F.col("kept.end"))))
               .groupBy("doc", "run", "group").agg(F.min(F.struct("start", "kept")).alias("head"), F.max("end").alias("end"))
               .select("doc", "head.start", "end", "head.kept"))
    order = Window.partitionBy("doc").orderBy("start", "end")
    apart = F.col("start") >= F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("span", F.sum("apart").over(order))
            .groupBy("doc", "span").agg(F.min(F.struct("start", "kept")).alias("head"), F.max("end").alias("end"))
            .select(F.col("doc").alias("doc_id"), "head.start", "end", F.col("head.kept.doc").alias("kept_doc_id"),
                    F.col("head.kept.start").alias("kept_start")))


def remove_spans(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the characters of ``spans``; column ``removed`` keeps the original offsets.

    All rows and other columns stay; ``removed`` (replaced if present) is an array of
    ``start, end`` in order, empty where nothing was removed.
    """
    lists = (spans.groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans")))
    joined = docs.drop("removed").join(lists, docs[doc_id].eqNullSafe(F.col("_doc")), "left")
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    cut = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at")),
                      lambda a, s: F.struct(
                          F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"])).alias("out"),
                          s["end"].alias("at")),
                      lambda a: F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, F.length(text))))
    return (joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cut))
            .withColumn("removed", F.coalesce("_spans", none)).drop("_doc", "_spans"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that the corpus already holds earlier."""
    return repeated_passages(read_table(spark, folder, "documents"))

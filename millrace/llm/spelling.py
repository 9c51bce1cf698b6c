"""Groups of spelling variants: words of a corpus that differ by one letter.

The vocabulary is joined with itself by chunks.  A word is cut in the middle into two
disjoint chunks; one edit leaves one of them as it is, and half of the other.  What is left
is the word's key, one for each quarter that the edit may hit.  A word of the same length or
one letter longer contributes its grams at the places where these chunks can lie, at most one
letter further on.  Equal keys are candidates, and the join itself verifies them.

All joins are sort-merge joins: a vocabulary is small on disk but, with several keys for each word,
takes a hundred times as much in memory, which Spark would otherwise broadcast through its driver.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import scratch_path

LETTERS = "[A-Za-zÀ-ÿ]+"


def text_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word``: every run of Latin letters in every text, ``A-Z`` lower-cased; null texts have none."""
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def _keys(length: Column, longer: int) -> Column:
    """For words of ``length + longer`` letters: what is left after an edit in each quarter of one of ``length``."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    kept = [F.struct(length.cast("int").alias("length"), F.lit(quarter).alias("quarter"),
                     F.concat(F.substring("word", F.lit(1), cuts[quarter].cast("int")),
                              F.substring("word", (cuts[quarter + 1] + longer + 1).cast("int"), F.length("word"))).alias("rest"))
            for quarter in range(4)]
    return F.array(*kept)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` of distinct words that differ by one inserted, deleted or replaced letter.

    Each pair comes once, the shorter word first and equally long ones in order.  Words with one
    key are compared inside the join, so pairs that fail are never written, and a key that
    very many words share can be split over tasks like any skewed join key.
    """
    length = F.length("word")
    chunks = words.select("word", F.inline(_keys(length, 0)))
    grams = words.select(F.col("word"), F.explode(F.concat(_keys(length, 0), _keys(length - 1, 1))).alias("key")) \
        .select(F.col("word").alias("near"), "key.*")
    pairs = chunks.join(grams.hint("merge"), ["length", "quarter", "rest"]).where(
        ((F.length("near") > F.length("word")) | (F.col("near") > F.col("word"))) & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select("word", "near").distinct()  # a letter put into a run of itself can count for two quarters


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word found at least ``min_count`` times.

    ``words`` has one row per occurrence in column ``word``; null and shorter words are left out.
    Words one edit apart are near.  A word's form is its near word with most occurrences (ties: the
    first in code-point order) if that has at least ``ratio`` times as many, and ``root`` is
    where the forms lead in the end.  A word without a form is its own root.

    Occurrences are added up within tasks first, so a frequent word is never gathered.  Chains of forms are
    halved by each join, so their number grows with the logarithm of the longest chain.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms end somewhere")
    spark, work = words.sparkSession, scratch_path(words.sparkSession, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    known = stored(words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= min_count), "words")
    pairs = near_words(known)
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    best = (both.join(known.withColumnRenamed("word", "near").withColumnRenamed("n", "near_n").hint("merge"), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    enough = -F.col("best.col1") >= ratio * F.col("n")
    judged = stored(known.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.col1")).alias("form_n")), "forms")

    roots = judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = judged.agg(F.max("n")).first()[0] or min_count
    longest = math.log(max(1, most / min_count), ratio)  # each step has ratio times the occurrences
    for step in range(math.ceil(math.log2(max(1, longest)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots{step}")
    return (judged.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

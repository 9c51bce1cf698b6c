"""Removal of lines that many documents share (menus, licence lines, notices).

Lines are compared by a key: the line without surrounding white space and with
``A-Z`` lower-cased.  Only hashes of keys are counted and joined; the text moves
once, with the positions of the lines that its document loses.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import read_table

HOT = 1000  # lines found in most documents, which are marked where they are instead of being gathered by line
WHITE = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines have in common when they count as the same line."""
    return F.translate(F.trim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Keeps all rows and columns; ``text`` becomes the kept lines joined by newlines,
    and ``n_lines`` and ``n_dropped`` (columns of these names are replaced) count the
    lines before and those removed.  Keys shorter than ``min_chars`` characters are
    kept.  Rows with one ``doc_id`` (null included) count as one document, and each
    row loses its own lines.  A text that is null or loses all its lines becomes empty.

    Distinct (key, document) pairs are counted with partial sums, and the ``HOT`` most common lines
    are sent to all tasks, so a line found everywhere is never gathered in one task.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # Rows are told apart by id and text, so repeated ids don't share line positions.
    rows = docs.select(F.col(doc_id).alias("_doc"), F.xxhash64(doc_id, text).alias("_row"), text_lines(F.col(text)).alias("_lines"))
    lines = (rows.select("_doc", "_row", F.posexplode("_lines").alias("_pos", "_line"))
             .withColumn("_key", line_key(F.col("_line")))
             .where(F.length("_key") >= min_chars)
             .select("_doc", "_row", "_pos", F.xxhash64("_key").alias("_h1"), F.hash("_key").alias("_h2")))
    shared = (lines.select("_h1", "_h2", F.struct("_doc").alias("_in")).distinct()
              .groupBy("_h1", "_h2").count().where(F.col("count") >= min_documents))
    hot = shared.orderBy(F.desc("count"), "_h1", "_h2").limit(HOT).select("_h1", "_h2", F.lit(True).alias("_hot"))
    marked = (lines.join(F.broadcast(hot), ["_h1", "_h2"], "left")
              .withColumn("_h1", F.when(F.col("_hot"), F.xxhash64("_row", "_pos")).otherwise(F.col("_h1"))))
    dropped = (marked.join(shared.select("_h1", "_h2", F.lit(True).alias("_shared")), ["_h1", "_h2"], "left").where("_hot or _shared")
               .groupBy("_doc", "_row").agg(F.sort_array(F.collect_set("_pos")).alias("_dropped"))
               .withColumnRenamed("_doc", "_id").withColumnRenamed("_row", "_id_row"))
    joined = docs.join(dropped, docs[doc_id].eqNullSafe(F.col("_id"))
                       & (F.xxhash64(docs[doc_id], docs[text]) == F.col("_id_row")), "left")
    # The lines between dropped ones stay; each stretch is taken as a whole.
    edges = F.concat(F.array(F.lit(-1)), "_dropped", F.array(F.size("_lines")))
    stretch = F.transform(F.sequence(F.lit(1), F.size("_edges") - 1), lambda i: F.slice(
        "_lines", F.get("_edges", i - 1) + 2, F.get("_edges", i) - F.get("_edges", i - 1) - 1))
    return (joined.withColumn("_lines", text_lines(F.col(text))).withColumn("_edges", edges)
            .withColumn("n_lines", F.size("_lines").cast("bigint"))
            .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint"))
            .withColumn(text, F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text), F.lit("")))
                        .otherwise(F.array_join(F.flatten(stretch), "\n")))
            .drop("_id", "_id_row", "_dropped", "_lines", "_edges"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped and the SHA-256 of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


SHARED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
  SELECT doc_id, pos, line, translate(trim(line, E' \t\n\x0b\x0c\r'),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), shared AS (
  SELECT key FROM lines WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE shared.key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
"""

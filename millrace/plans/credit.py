"""Credit-report jobs over ``report_files`` (file_path, content, arrived_at)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import credit as cr
from millrace.operators import report_fields as rf
from millrace.operators.masking import masked_reports
from millrace.session import scratch_path
from millrace.sources.reports import sink_report_json
from millrace.sources.tables import read_table, spread

AS_OF = "2025-01-01"
# Percentiles reported for the risk score.
RISK_PERCENTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return cr.parse_reports(spread(read_table(spark, root, "report_files")))


def credit_report_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The fifty-field feature record of every parsing report file."""
    return cr.credit_features(_parsed(spark, root), as_of)


def write_credit_features(spark: SparkSession, files: DataFrame, features_path: str,
                          rejects_path: str, as_of: str = AS_OF) -> None:
    """Write features as JSON per report and the rejects to a separate folder."""
    parsed = cr.parse_reports(files)
    sink_report_json(cr.credit_features(parsed, as_of), features_path)
    cr.rejects(parsed).write.mode("errorifexists").parquet(rejects_path)


def credit_report_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Files that cannot be parsed, with the reason."""
    return cr.rejects(_parsed(spark, root))


def credit_snapshot_features(spark: SparkSession, root: str) -> DataFrame:
    """The 25 snapshot totals typed, utilization defaulted and three ratios."""
    snap = cr.with_snapshot(cr.accepted(_parsed(spark, root)))
    return snap.select("file_path", "report_id", *cr.SNAPSHOT_OUTPUT)


def borrower_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Borrower name, inquiry date, tenure, age, addresses, employers and score."""
    parsed = cr.with_borrower(cr.accepted(_parsed(spark, root)), as_of)
    return parsed.select("file_path", "report_id", *cr.BORROWER_OUTPUT)


def report_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen label histograms in long form."""
    return cr.label_counts_long(cr.accepted(_parsed(spark, root)))


def pay_history_with_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Payment-status counts with monthly statuses, and empty histories."""
    return cr.pay_history_with_monthly(cr.accepted(_parsed(spark, root)))


def decode_tradeline_codes(spark: SparkSession, root: str) -> DataFrame:
    """Industry and payment-status codes of each tradeline with their names."""
    return cr.decode_tradeline_codes(cr.accepted(_parsed(spark, root)))


def report_employers(spark: SparkSession, root: str) -> DataFrame:
    """One row per employer listed on a report."""
    return cr.report_employers(cr.accepted(_parsed(spark, root)))


def portfolio_label_totals(spark: SparkSession, root: str) -> DataFrame:
    """How often each label occurs across all reports, and in how many."""
    long = cr.label_counts_long(cr.accepted(_parsed(spark, root)))
    return (long.groupBy("feature", "label")
            .agg(F.count(F.lit(1)).alias("reports"), F.sum("n").cast("bigint").alias("occurrences")))


def _scores_and_ratios(spark: SparkSession, root: str) -> DataFrame:
    parsed = cr.with_borrower(cr.with_snapshot(cr.accepted(_parsed(spark, root))), AS_OF)
    return parsed.select("file_path", "risk_score", "open_account_pct", "deragatory_account_pct")


def risk_score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Reports per 50-point risk-score band with average account ratios."""
    df = _scores_and_ratios(spark, root)
    band = (F.floor(F.col("risk_score") / 50) * 50).cast("int")
    return (df.groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg("open_account_pct").alias("avg_open_account_pct"),
                 F.avg("deragatory_account_pct").alias("avg_deragatory_account_pct")))


def risk_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate risk-score percentiles (rank error at most n / accuracy)."""
    df = _scores_and_ratios(spark, root).where(F.col("risk_score").isNotNull())
    q = df.agg(F.percentile_approx("risk_score", RISK_PERCENTILES, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in RISK_PERCENTILES]).alias("percentile"),
                         F.col("q").alias("risk_score"))
    return (q.where(F.col("q").isNotNull())
            .select(F.inline(pairs))
            .select(F.col("percentile").cast("double"), F.col("risk_score").cast("int")))


def _content_groups(files: DataFrame) -> DataFrame:
    """Files grouped by exact content, keyed by a SHA-256 digest and byte length."""
    return files.withColumn("_digest", F.concat_ws(":", F.sha2(F.col("content"), 256),
                                                   F.octet_length("content").cast("string")))


def _file_keys(files: DataFrame, *extra: str) -> DataFrame:
    """``(file_path, arrived_at, _digest, *extra)`` per file, checkpointed.

    The documents are hashed (and parsed, when asked) once; the grouping and
    the join back read the small checkpointed keys, and the join is a plain
    shuffle join that adaptive execution splits when one content is very
    common.
    """
    keyed = _content_groups(files).select("file_path", "arrived_at", "_digest", *extra)
    return keyed.checkpoint(eager=True)


def duplicate_report_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once with identical content.

    Content is compared through its digest, so only short keys cross the
    shuffle, not the documents.
    """
    keyed = _file_keys(read_table(spark, root, "report_files"))
    groups = (keyed.groupBy("_digest")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min_by("file_path", F.struct("arrived_at", "file_path")).alias("first_path"))
              .where(F.col("copies") >= 2))
    return (keyed.join(groups, "_digest")
            .select("file_path", "first_path", "copies",
                    (F.col("file_path") == F.col("first_path")).alias("is_first")))


def report_intake_daily(spark: SparkSession, root: str) -> DataFrame:
    """Files per UTC arrival date: parsed, rejected, repeats and distinct contents."""
    keyed = _file_keys(_parsed(spark, root), "parsed")
    first_seen = (keyed.groupBy("_digest")
                  .agg(F.min(F.struct("arrived_at", "file_path")).alias("_first")))
    judged = keyed.join(first_seen, "_digest").withColumn(
        "_repeat", F.struct("arrived_at", "file_path") > F.col("_first"))
    return (judged.groupBy(F.to_date("arrived_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.col("parsed"), True)).alias("parsed"),
                 F.count(F.when(~F.col("parsed"), True)).alias("rejected"),
                 F.count(F.when(F.col("_repeat"), True)).alias("repeats"),
                 F.count_distinct("_digest").alias("distinct_contents"))
            .select("arrival_date", "files", "parsed", "rejected", "repeats", "distinct_contents"))


def flatten_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each report as one wide row of ``Parent_child`` columns, for every element and attribute that any file has."""
    files = spread(read_table(spark, root, "report_files"))
    return rf.flatten_reports(files, rf.report_type(files))


def report_fields_by_section(spark: SparkSession, root: str) -> DataFrame:
    """Flattened fields grouped into one struct per name prefix, prefix stripped."""
    flat = flatten_reports(spark, root)
    return cr.split_by_prefix(flat, cr.section_prefixes(flat))


def report_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every element and attribute that reports carry: how often, how often with a value, and since when."""
    return rf.field_inventory(spread(read_table(spark, root, "report_files")))


def masked_credit_reports(spark: SparkSession, root: str, key: bytes | None = None, path: str | None = None) -> DataFrame:
    """Report files without personal details, written to a folder of their own that analysts may read.

    Keep one secret ``key`` to get the same tokens in every delivery; by default each run draws a new
    one, so its tokens can't be linked with those of other runs.  ``path`` must not exist yet; the default is a new folder below the shared one.
    """
    path = path or scratch_path(spark, "masked-reports")
    files = spread(read_table(spark, root, "report_files"))
    masked_reports(files, key or secrets.token_bytes(32)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def borrower_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Reports by the person they are about, with the change of risk score and debts since the one before."""
    return cr.borrower_timeline(cr.accepted(_parsed(spark, root)))


def payment_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """How accounts move between payment statuses from one month to the next."""
    return cr.payment_roll_rates(cr.accepted(_parsed(spark, root)))


def report_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How snapshot totals and label histograms shift between months of arrival."""
    return cr.feature_drift(cr.accepted(_parsed(spark, root)))


DUPLICATE_REPORT_DELIVERIES_SQL = """
WITH g AS (
  SELECT content, COUNT(*) AS copies,
         arg_min(file_path, (arrived_at, file_path)) AS first_path
  FROM report_files GROUP BY content HAVING COUNT(*) >= 2
)
SELECT f.file_path, g.first_path, g.copies, f.file_path = g.first_path AS is_first
FROM report_files f JOIN g USING (content)
"""

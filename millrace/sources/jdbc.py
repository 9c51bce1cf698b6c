"""Incremental extract from a relational source over JDBC.

The mark filter (``id > mark``) is pushed to the database, and the id range
above the mark is split into ``num_partitions`` stripes read in parallel, each
streamed with a bounded fetch size instead of one cursor paging through the
whole extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_id_bounds(spark: SparkSession, url: str, table: str, mark: int, id_col: str = "id",
                     properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and greatest id above the mark, computed by the database."""
    query = f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table} WHERE {id_col} > {int(mark)}) b"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def scan_jdbc_incremental(spark: SparkSession, url: str, table: str, mark: int, id_col: str = "id",
                          num_partitions: int = 64, fetch_size: int = 10_000,
                          properties: dict[str, str] | None = None) -> DataFrame | None:
    """Rows of ``table`` with ``id_col > mark``, read in parallel stripes; ``None`` if there are none."""
    bounds = source_id_bounds(spark, url, table, mark, id_col, properties)
    if bounds is None:
        return None
    lo, hi = bounds
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    df = spark.read.jdbc(url, table, column=id_col, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=props)
    return df.where(df[id_col] > mark)

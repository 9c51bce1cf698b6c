from pyspark.sql import functions as F

from millrace.operators.common import assign_sequence_ids, expand_counts


def test_expand_counts_spreads_a_hot_row(spark):
    df = spark.createDataFrame([("hot", 120_003), ("cold", 2), ("none", 0)], "k string, n bigint")
    out = expand_counts(df, "n", chunk=10_000)
    got = {r.k: r.c for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {"hot": 120_003, "cold": 2}
    assert out.columns == ["k"]
    per_task = out.where(F.col("k") == "hot").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1


def test_sequence_ids_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 3).alias("key"))
    out = assign_sequence_ids(df.repartition(5), ["key"], 100, "seq").collect()
    pairs = sorted((r.key, r.seq) for r in out)
    assert [s for _, s in pairs] == list(range(100, 5100))


def test_components_of_chains_stars_and_rings(spark):
    from millrace.operators.common import connected_components
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((200, i) for i in range(201, 230)), (300, 301), (301, 302), (302, 300), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {i: i // 100 * 100 for i in (*range(100, 161), *range(200, 230), 300, 301, 302)}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0

from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.operators import skew
from holdfast.operators.graph import connected_components
from holdfast.operators.skew import JoinKeyDistribution, grid_join, salted_join
from tests.support import table, collect_sorted_tuples


def _events(session):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 50) END"
    return session.range(3000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def fixed(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    lookup = table(
        "key string, up_to int",
        [("hot", 900), ("hot", 2000), ("7", 1500), (None, 9999), ("x", 1)],
    )
    events = _events(spark)
    range_condition = F.col("id") < F.col("up_to")
    salted = salted_join(
        events, lookup, ["key"], "id", how, range_condition, rows_per_salt=100
    )
    unsalted = events.join(
        lookup, (events["key"] == lookup["key"]) & range_condition, how
    )
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        unsalted, "id", events["key"], "up_to"
    )


def test_hot_and_null_keys_are_distributed_across_partitions(fixed):
    lookup = _events(fixed).groupBy("key").agg(F.max("id").alias("last_id"))
    joined = salted_join(
        _events(fixed), lookup, ["key"], "id", "left", rows_per_salt=25
    )
    partition_sizes = [len(partition) for partition in joined.rdd.glom().collect()]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 750


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_key_is_salted_into_balanced_partitions(fixed, monkeypatch, how):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1_000)
    fixed.conf.set("spark.sql.shuffle.partitions", "60")
    df = fixed.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS word")
    key_counts = df.groupBy("word").agg(F.count("*").alias("uses"))
    lookup = key_counts.filter("word != 7")
    joined = JoinKeyDistribution.of(key_counts, "word", "uses").join(
        df, lookup, "word", spread_by="id", how=how
    )
    rows = collect_sorted_tuples(joined.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in rows] == collect_sorted_tuples(
        df.join(lookup, "word", how), "id", "word", "uses"
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < len(rows) / 10
    )


@pytest.mark.parametrize("rows", [0, 60_000])
def test_uniformly_distributed_keys_are_not_salted(spark, monkeypatch, rows):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1_000)
    key_counts = spark.range(rows).groupBy((F.col("id") % 20).alias("key")).count()
    assert JoinKeyDistribution.of(key_counts, "key", "count").rows_per_salt is None


@pytest.mark.usefixtures("plain_and_salted_joins")
def test_connected_components_merges_only_linked_star_graphs(spark):
    star_edges = spark.range(3, 9_003).selectExpr("id % 3 AS source", "id AS target")
    labels = connected_components(
        star_edges.union(table("source long, target long", [(3, 4)]))
    )
    assert collect_sorted_tuples(labels.groupBy("component").count(), "count") == [
        (3_001,),
        (6_002,),
    ]


@pytest.mark.parametrize(("calls", "accounts"), [(2, 6_000), (6_000, 2), (100, 120)])
def test_grid_join_distributes_hot_key_regardless_of_which_side_is_large(
    spark, calls, accounts
):
    left = spark.range(calls + 2).selectExpr(
        f"greatest(id - {calls}, -1) AS link", "id AS call"
    )
    right = spark.range(accounts + 1).selectExpr(
        f"greatest(id - {accounts}, -1) AS link", "id AS account"
    )
    joined = grid_join(left, right, ["link"], pairs_per_cell=100)
    rows = collect_sorted_tuples(joined.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in rows] == collect_sorted_tuples(left.join(right, "link"))
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 4
    )


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="inner"):
        salted_join(_events(spark), _events(spark), ["key"], "id", "full")

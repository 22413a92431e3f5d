"""Use the ownership history to detect organization ids that do not represent one stable customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import is_true
from holdfast.operators.graph import connected_components
from holdfast.operators.ownership import (
    OPEN_END_TIMESTAMP,
    fill_open_period_ends,
    with_covered_to,
)
from holdfast.operators.ranking import SortedGroups
from holdfast.operators.skew import salted_join
from holdfast.sources.storage import materialize


def contested_periods(history: DataFrame) -> DataFrame:
    """Deduplicate ownership periods and flag those that overlap another owner's as ``contested``.

    ``copies`` is the number of occurrences of each period. To avoid pairwise comparison, a sweep
    line over each account's timeline tracks the two latest end times, from different owners, among
    the periods started so far. Each period is checked against them at its end boundary.
    """
    boundaries = fill_open_period_ends(history).select(
        "*",
        F.expr("stack(2, valid_from, true, valid_to, false) AS (moment, begins)"),
    )
    is_start = F.col("begins")
    valid_to = F.col("valid_to")
    leader_is_other_org = F.col("leader.org_id") != F.col("org_id")
    overlap_end = F.when(
        is_start & leader_is_other_org, F.least(valid_to, "leader.valid_to")
    )
    # Sort ends before starts at equal timestamps so that adjacent periods do not count as overlapping.
    sort_columns = ["moment", "begins", "org_id", "valid_from", "valid_to"]
    timeline = (
        SortedGroups.of(boundaries, ["account_uri"], sort_columns)
        .distinct()
        .with_earlier_max("leader", F.when(is_start, F.struct("valid_to", "org_id")))
        .with_earlier_max("runner_up_end", overlap_end)
    )
    other_owner_end = F.when(leader_is_other_org, F.col("leader.valid_to")).otherwise(
        F.col("runner_up_end")
    )
    return timeline.rows.filter(~is_start).select(
        "account_uri",
        "org_id",
        "valid_from",
        F.expr(f"nullif(valid_to, {OPEN_END_TIMESTAMP}) AS valid_to"),
        "copies",
        is_true(other_owner_end > F.col("valid_from")).alias("contested"),
    )


def find_unstable_orgs(history: DataFrame) -> DataFrame:
    """Find organizations with ownership gaps or overlaps so they can be excluded from training.

    Their volume appears to drop and recover without any change in customer behaviour. ``returns``
    counts the times ownership of an account resumed after a gap, and ``contested_periods`` counts
    the distinct periods that overlap another organization's.
    """
    gaps = with_covered_to(history).filter(F.col("valid_from") > F.col("covered_to"))
    overlaps = contested_periods(history).filter("contested")
    anomalies = gaps.select("org_id", F.lit(False).alias("contested")).unionByName(
        overlaps.select("org_id", "contested")
    )
    return anomalies.groupBy("org_id").agg(
        F.count_if(~F.col("contested")).alias("returns"),
        F.count_if("contested").alias("contested_periods"),
    )


def find_ownership_clusters(history: DataFrame) -> DataFrame:
    """Cluster organizations that are connected through accounts they have both owned.

    A cluster is often one customer whose id has changed. Transfers within it look like attrition,
    and its members can leak across a train/test split. ``family_id`` is its smallest ``org_id``.
    """
    account_owners = history.select("account_uri", "org_id").distinct()
    accounts = materialize(
        account_owners.groupBy("account_uri").agg(
            F.min("org_id").alias("hub"), F.count("*").alias("count")
        )
    )
    # Link every owner to one hub per account to connect them without generating all pairs.
    shared_accounts = accounts.filter(F.col("count") > 1)
    edges = salted_join(
        account_owners,
        shared_accounts.drop("count"),
        ["account_uri"],
        "org_id",
        key_counts=shared_accounts,
    )
    labels = connected_components(edges.selectExpr("org_id AS source", "hub AS target"))

    # Attribute each account to its hub so that it is counted only once.
    orgs = (
        history.selectExpr("org_id", "0 AS accounts")
        .unionByName(accounts.selectExpr("hub AS org_id", "1 AS accounts"))
        .groupBy("org_id")
        .agg(F.sum("accounts").alias("accounts"))
    )
    members = materialize(
        orgs.join(
            labels.withColumnRenamed("node", "org_id"), "org_id", "left"
        ).withColumn("component", F.coalesce("component", "org_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("org_id").alias("family_id"),
        F.count("*").alias("family_orgs"),
        F.sum("accounts").alias("family_accounts"),
    )
    clustered_orgs = salted_join(members, clusters, ["component"], "org_id")
    return clustered_orgs.select(
        "org_id", "family_id", "family_orgs", "family_accounts"
    )

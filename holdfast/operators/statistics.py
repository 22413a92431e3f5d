"""Statistics for the predictive power and distribution drift of features.

Features are processed in long format, one row per (``feature``, ``value``), so the number of Spark
jobs does not grow with the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import coalesce_zero
from holdfast.functions.numbers import safe_divide
from holdfast.operators.ranking import decile, aggregate_decile_runs, with_row_rank
from holdfast.sources.storage import materialize

# Smoothing constant that avoids log(0) for empty bins.
MIN_BIN_SHARE = 0.001

CUT_NUMBERS = range(1, 10)


def unpivot_features(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and feature, keeping nulls.

    ``feature`` is the index into ``features``, which is cheaper to compare and shuffle than the
    name; ``with_feature_names`` maps it back to the name.
    """
    cast_exprs = ", ".join(f"CAST(`{name}` AS {value_type})" for name in features)
    return df.selectExpr(
        *id_cols, f"posexplode(array({cast_exprs})) AS (feature, value)"
    )


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("feature", F.get(F.lit(list(features)), "feature"))


def tie_breaker(key_col: str) -> Column:
    """Return a deterministic, label-independent sort key for the rows of a monthly panel.

    Breaking ties by row order could make a constant feature look predictive if that order is
    correlated with the label.
    """
    return F.unhex(
        F.md5(F.concat(F.col(key_col), F.col("cohort_month").cast("string")))
    )


def _unpivot_non_null_values(
    panel_df: DataFrame,
    key_col: str,
    id_cols: Sequence[str],
    features: Sequence[str],
    value_type: str,
) -> DataFrame:
    long_df = unpivot_features(
        panel_df.withColumn("tie", tie_breaker(key_col)),
        [*id_cols, "tie"],
        features,
        value_type,
    )
    return long_df.filter(F.isnotnull("value"))


def compute_feature_deciles(
    panel_df: DataFrame,
    key_col: str,
    features: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Compute the exact ``row_rank`` and equal-frequency ``decile`` of each non-null value in a materialized panel."""
    id_cols = [key_col, "cohort_month"]
    long_df = _unpivot_non_null_values(panel_df, key_col, id_cols, features, value_type)
    ranked_df = with_feature_names(
        with_row_rank(long_df, ["feature"], ["value", "tie"]), features
    )
    return ranked_df.select(
        "feature", *id_cols, "value", "row_rank", decile().alias("decile")
    )


def count_labels(
    df: DataFrame, group_cols: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Compute ``event_count`` and ``non_event_count`` per group."""
    return df.groupBy(*group_cols).agg(
        F.count_if(F.col(label_col) == 1).alias("event_count"),
        F.count_if(F.col(label_col) == 0).alias("non_event_count"),
    )


def count_labels_from_runs(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count labels like ``count_labels``, from pre-aggregated rows with ``size`` and ``events`` counts."""
    return runs_df.groupBy(*group_cols).agg(
        F.sum("events").alias("event_count"),
        F.sum(F.col("size") - F.col("events")).alias("non_event_count"),
    )


def with_information_value(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add per-bin weight of evidence ``woe`` and per-group information value ``iv`` to ``count_labels`` output."""
    group_window = Window.partitionBy(*group_cols)

    def bin_share(count_col: str) -> Column:
        return coalesce_zero(
            safe_divide(count_col, F.sum(count_col).over(group_window))
        )

    event_share = F.col("_events")
    non_event_share = F.col("_others")
    woe = F.ln((non_event_share + MIN_BIN_SHARE) / (event_share + MIN_BIN_SHARE))
    return (
        bins_df.withColumns(
            {
                "_events": bin_share("event_count"),
                "_others": bin_share("non_event_count"),
            }
        )
        .withColumns(
            {
                "woe": woe,
                "iv": F.sum((non_event_share - event_share) * woe).over(group_window),
            }
        )
        .drop("_events", "_others")
    )


def compute_information_value(
    panel_df: DataFrame, key_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute WoE per feature decile and IV per feature against ``label`` for a materialized panel."""
    long_df = _unpivot_non_null_values(panel_df, key_col, ["label"], features, "double")
    event_count = F.sum("label").alias("events")
    runs_df = aggregate_decile_runs(
        long_df, ["feature"], ["value", "tie"], {"all": F.lit(True)}, (), [event_count]
    )
    bins_df = count_labels_from_runs(
        runs_df.withColumnRenamed("all_decile", "decile"), ["feature", "decile"]
    )
    return with_feature_names(with_information_value(bins_df, ["feature"]), features)


def mutual_information() -> Column:
    """Return an aggregate for mutual information, in nats, over one ``count_labels`` row per value.

    It is computed as H(label) - H(label | value), which avoids a join with the totals regardless
    of the feature's cardinality.
    """

    def weighted_entropy(events: Column, non_events: Column) -> Column:
        def entropy_term(count: Column) -> Column:
            return F.when(
                count > 0, count * F.ln(safe_divide(events + non_events, count))
            ).otherwise(0.0)

        return entropy_term(events) + entropy_term(non_events)

    events = F.col("event_count")
    non_events = F.col("non_event_count")
    weighted_gain = weighted_entropy(F.sum(events), F.sum(non_events)) - F.sum(
        weighted_entropy(events, non_events)
    )
    return F.greatest(
        safe_divide(weighted_gain, F.sum(events + non_events)), F.lit(0.0)
    )


def compute_categorical_mutual_information(
    df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each categorical feature's mutual information with ``label``, treating null as a category."""
    counts_df = count_labels(
        unpivot_features(df, ["label"], features, "string"), ["feature", "value"]
    )
    mutual_info_df = counts_df.groupBy("feature").agg(
        F.count("*").alias("distinct_values"), mutual_information().alias("mutual_info")
    )
    return with_feature_names(mutual_info_df, features)


def cut_points(population: str) -> Column:
    """Return an aggregate for a population's nine decile cut points over ``aggregate_decile_runs`` output."""
    cut_exprs = [
        f"min(value) FILTER (WHERE {population}_tenths >= {number})"
        for number in CUT_NUMBERS
    ]
    return F.expr(f"array({', '.join(cut_exprs)}) AS {population}_cuts")


def bin_number(value_col: str, cuts_col: str) -> Column:
    """Return the number of cut points strictly below the value, or null if the value is null."""
    return F.expr(
        " + ".join(
            f"int({cuts_col}[{number - 1}] < {value_col})" for number in CUT_NUMBERS
        )
    )


def compute_psi_from_bins(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's totals and ``psi`` from the per-bin counts ``train_values`` and ``test_values``."""
    group_window = Window.partitionBy(*group_cols)

    def bin_share(count_col: str) -> Column:
        raw_share = safe_divide(count_col, F.sum(count_col).over(group_window))
        return F.when(raw_share == 0, MIN_BIN_SHARE).otherwise(raw_share)

    train_share = bin_share("train_values")
    test_share = bin_share("test_values")
    bin_psi_df = bins_df.withColumn(
        "psi", (test_share - train_share) * F.ln(test_share / train_share)
    )
    totals = [
        F.sum(name).alias(name) for name in ("train_values", "test_values", "psi")
    ]
    return bin_psi_df.groupBy(*group_cols).agg(*totals)


def compute_population_stability(
    df: DataFrame, features: Sequence[str], is_test: Column
) -> DataFrame:
    """Compute each feature's train/test population stability index (PSI); null if either split is empty.

    Both splits are binned at the exact deciles of the training (non-test) rows.
    """
    long_df = unpivot_features(df.withColumn("is_test", is_test), ["is_test"], features)
    populations = {"train": F.isnotnull("value") & ~F.col("is_test")}
    runs_df = materialize(
        aggregate_decile_runs(long_df, ["feature"], ["value"], populations, ["is_test"])
    )
    # Safe to broadcast: there is only one row per feature.
    cuts_df = F.broadcast(runs_df.groupBy("feature").agg(cut_points("train")))
    bins_df = (
        runs_df.join(cuts_df, "feature")
        .groupBy("feature", bin_number("value", "train_cuts"))
        .agg(
            F.expr("sum(if(train, size, 0)) AS train_values"),
            F.expr("sum(if(is_test AND value IS NOT NULL, size, 0)) AS test_values"),
        )
    )
    return with_feature_names(compute_psi_from_bins(bins_df, ["feature"]), features)


def approximate_medians(
    df: DataFrame, features: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Estimate medians in one pass using mergeable sketches, with a rank error of at most ``1 / accuracy``."""
    summary_exprs = ", ".join(
        f"""named_struct(
            'feature', '{name}',
            'value_count', count(`{name}`),
            'null_count', count(*) - count(`{name}`),
            'approx_median', percentile_approx(double(`{name}`), 0.5, {accuracy}))"""
        for name in features
    )
    return df.selectExpr(f"array({summary_exprs}) AS summaries").select(
        F.inline("summaries")
    )

"""Profile every feature against every attrition target using a fixed number of scans."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from holdfast.functions.columns import ColumnOrName, coalesce_zero
from holdfast.functions.numbers import safe_divide, fast_round
from holdfast.operators import statistics
from holdfast.operators.encoding import build_label_codes, encode_column
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.quantiles import compute_decile_counts
from holdfast.operators.ranking import with_global_row_number
from holdfast.operators.sampling import draw, sample_exact_size
from holdfast.operators.targets import Target
from holdfast.periods import month_start
from holdfast.session import wide_table_mode
from holdfast.sources.storage import materialize
from holdfast.sources.tables import require_columns

# Number of most recent months held out to measure drift.
HOLDOUT_MONTHS = 3

# Features are compared at this precision, so that floating-point noise does not break ties.
DECIMAL_PLACES = 6

# The key, outcome columns and exclusion flags are never features.
_NON_FEATURE_PATTERN = re.compile(
    r"org_id|status|(target|immature|short_history|status)_.*|is_(event|noise|post_attrition)"
)

_FEATURE_TARGET_KEYS = ["feature", "target"]


def get_candidate_features(df: DataFrame) -> list[str]:
    """Return the numeric, boolean and string feature candidates of a master or model-feature table."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType, StringType))
        and not _NON_FEATURE_PATTERN.fullmatch(field.name)
    ]


def get_first_test_month(df: DataFrame, month_col: str = "cohort_month") -> date:
    """Return the first month of the test set in the time-based train/test split."""
    latest_month = df.agg(F.max(month_col)).first()[0]
    return (
        date.max
        if latest_month is None
        else month_start(latest_month, 1 - HOLDOUT_MONTHS)
    )


@dataclass(frozen=True)
class _Population:
    """Training rows shared by one or more targets, so that they are ranked only once."""

    name: str
    targets: tuple[Target, ...]
    side: Column

    def column(self, suffix: str) -> str:
        return f"{self.name}_{suffix}"


# A row's split (``side``) in a population: train, dropped by downsampling, or test. Null for immature rows.
_TRAIN, _THINNED_OUT, _TEST = _SIDES = range(3)


def _build_populations(
    df: DataFrame, targets: Sequence[Target], max_negatives: int | None
) -> list[_Population]:
    is_test = F.col("cohort_month") >= get_first_test_month(df)

    def assign_split(target: Target, train_split: Column | int = _TRAIN) -> Column:
        return F.when(
            ~F.col(target.immature_flag), F.when(is_test, _TEST).otherwise(train_split)
        )

    def downsample_negatives(target: Target) -> _Population:
        is_negative = F.col(target.column) == 0
        negatives = df.filter((assign_split(target) == _TRAIN) & is_negative)
        sampled = sample_exact_size(negatives, ORG_MONTH, max_negatives)
        draw_threshold = sampled.agg(
            F.coalesce(F.max(draw(ORG_MONTH)), F.lit(-1.0))
        ).first()[0]
        train_split = F.when(
            is_negative & (draw(ORG_MONTH) > draw_threshold), _THINNED_OUT
        ).otherwise(_TRAIN)
        return _Population(
            f"for_{target.column}", (target,), assign_split(target, train_split)
        )

    if max_negatives is not None:
        return [downsample_negatives(target) for target in targets]
    targets_by_horizon = defaultdict(list)
    for target in targets:
        targets_by_horizon[f"for_{target.horizon}m"].append(target)
    return [
        _Population(name, tuple(group), assign_split(group[0]))
        for name, group in targets_by_horizon.items()
    ]


def _event_counts(populations: Sequence[_Population]) -> list[Column]:
    return [F.sum(t.column).alias(t.column) for p in populations for t in p.targets]


def _aggregate_runs(
    runs: DataFrame, keys: Sequence[ColumnOrName], populations: Sequence[_Population]
) -> DataFrame:
    size = F.sum("size").alias("size")
    return runs.groupBy("feature", *keys).agg(size, *_event_counts(populations))


def _unpivot_targets(
    counts: DataFrame, populations: Sequence[_Population], *fields: str
) -> DataFrame:
    """Unpivot the per-population columns of ``counts`` into one row per target."""
    target_exprs = [
        ", ".join(
            [
                f"'{target.column}' AS target",
                f"{target.column} AS events",
                *[f"{population.column(field)} AS {field}" for field in fields],
            ]
        )
        for population in populations
        for target in population.targets
    ]
    return counts.selectExpr(
        "*", f"inline(array({', '.join(f'struct({e})' for e in target_exprs)}))"
    )


def _encode_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``tie`` breaker, round floats, label-encode strings in sorted order and materialize."""
    string_cols = [
        name for name, dtype in df.dtypes if name in features and dtype == "string"
    ]
    numeric_exprs = {
        name: F.expr(f"double(`{name}`)")
        for name in features
        if name not in string_cols
    }
    for name, dtype in df.dtypes:
        if name in features and dtype in ("float", "double"):
            numeric_exprs[name] = fast_round(numeric_exprs[name], DECIMAL_PLACES)
    features_df = materialize(
        df.withColumns({"tie": statistics.tie_breaker("org_id"), **numeric_exprs})
    )
    if not string_cols:
        return features_df
    label_codes = build_label_codes(features_df, string_cols)
    for name in string_cols:
        encoded = encode_column(features_df, label_codes, name, "_number")
        features_df = encoded.withColumn(
            name, F.when(F.isnotnull(name), F.col("_number"))
        ).drop("_number")
    return materialize(features_df)


def _unpivot_feature_values(
    df: DataFrame, features: Sequence[str], populations: Sequence[_Population]
) -> DataFrame:
    split_exprs = {
        population.column("side"): population.side for population in populations
    }
    label_cols = [
        target.column for population in populations for target in population.targets
    ]
    return statistics.unpivot_features(
        df.withColumns(split_exprs), [*split_exprs, *label_cols], features
    )


def _compute_bin_counts(
    df: DataFrame, features: Sequence[str], populations: Sequence[_Population]
) -> DataFrame:
    """Count mature rows per feature, target, split, bin and decile. Nulls go to the median's bin."""
    population_specs = [
        (population.side, [target.column for target in population.targets])
        for population in populations
    ]
    return materialize(
        compute_decile_counts(df, features, population_specs, len(_SIDES), "tie")
    )


def _compute_categorical_mutual_info(
    df: DataFrame, categorical_cols: Sequence[str], populations: Sequence[_Population]
) -> DataFrame:
    """Compute mutual information with one bin per distinct value, including null."""
    split_cols = [population.column("side") for population in populations]
    values = _unpivot_feature_values(df, categorical_cols, populations).withColumn(
        "size", F.lit(1)
    )
    counts = _aggregate_runs(values, ["value", *split_cols], populations)
    train_counts = _unpivot_targets(counts, populations, "side").filter(
        F.col("side") == _TRAIN
    )
    grouped = statistics.count_labels_from_runs(
        train_counts, [*_FEATURE_TARGET_KEYS, "value"]
    ).groupBy(*_FEATURE_TARGET_KEYS)
    return statistics.with_feature_names(
        grouped.agg(statistics.mutual_information().alias("by_value")), categorical_cols
    )


def _compute_separation_metrics(bin_counts: DataFrame) -> DataFrame:
    """Compute the information value and the highest decile event rate."""
    decile_counts = statistics.count_labels_from_runs(
        bin_counts.filter(F.isnotnull("decile")), [*_FEATURE_TARGET_KEYS, "decile"]
    )
    iv_df = statistics.with_information_value(decile_counts, _FEATURE_TARGET_KEYS)
    event_rate = safe_divide(
        "event_count", F.col("event_count") + F.col("non_event_count")
    )
    return iv_df.groupBy(*_FEATURE_TARGET_KEYS).agg(
        F.max("iv").alias("iv"), F.max(event_rate).alias("best_rate")
    )


def _compute_distribution_metrics(bin_counts: DataFrame) -> DataFrame:
    """Compute drift (PSI), mutual information, missing share and the overall event rate."""

    def count_rows_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, size, 0))")

    split_counts = bin_counts.groupBy(*_FEATURE_TARGET_KEYS, "bin").agg(
        count_rows_where(f"side = {_TRAIN} AND NOT is_missing").alias("train_values"),
        count_rows_where(f"side = {_TEST} AND NOT is_missing").alias("test_values"),
    )
    train_counts = statistics.count_labels_from_runs(
        bin_counts.filter(F.col("side") == _TRAIN), [*_FEATURE_TARGET_KEYS, "bin"]
    )
    train_metrics = train_counts.groupBy(*_FEATURE_TARGET_KEYS).agg(
        statistics.mutual_information().alias("mutual_info"),
        F.expr(
            "try_divide(sum(event_count), sum(event_count + non_event_count)) AS event_rate"
        ),
    )
    before_downsampling = bin_counts.filter(F.col("side") != _TEST).groupBy(
        *_FEATURE_TARGET_KEYS
    )
    missing_shares = before_downsampling.agg(
        safe_divide(count_rows_where("is_missing"), F.sum("size")).alias(
            "missing_share"
        )
    )
    return (
        statistics.compute_psi_from_bins(split_counts, _FEATURE_TARGET_KEYS)
        .join(train_metrics, _FEATURE_TARGET_KEYS)
        .join(missing_shares, _FEATURE_TARGET_KEYS)
    )


def profile_features(
    master: DataFrame,
    targets: Sequence[Target],
    features: Sequence[str],
    max_negatives: int | None = None,
) -> DataFrame:
    """Return one row of metrics per feature and target with a non-null training value.

    For each target, mature rows are split by time. ``iv``, ``max_lift``, ``mutual_info`` and
    ``missing_share`` describe the training set; ``psi`` measures drift from train to test.
    String and boolean features have ``kind`` category: they are ranked in sorted order like
    numeric features, but their mutual information uses one bin per distinct value.

    ``max_negatives`` downsamples the negative training rows so that a rare target is profiled on a
    more balanced population. The missing share is always computed before downsampling.
    """
    flag_cols = dict.fromkeys(
        name for t in targets for name in (t.column, t.immature_flag)
    )
    require_columns(master, [*ORG_MONTH, *flag_cols, *features], "the profiled table")
    with wide_table_mode(master.sparkSession):
        encoded = _encode_features(
            master.select(*ORG_MONTH, *flag_cols, *features), features
        )
        populations = _build_populations(encoded, targets, max_negatives)
        bin_counts = _compute_bin_counts(encoded, features, populations)
    metrics = _compute_separation_metrics(bin_counts).join(
        _compute_distribution_metrics(bin_counts), _FEATURE_TARGET_KEYS
    )
    lift = coalesce_zero(safe_divide("best_rate", "event_rate")).alias("max_lift")
    metrics = statistics.with_feature_names(metrics, features)
    if categorical_cols := [
        name
        for name, dtype in master.select(*features).dtypes
        if dtype in ("string", "boolean")
    ]:
        metrics = metrics.join(
            _compute_categorical_mutual_info(encoded, categorical_cols, populations),
            _FEATURE_TARGET_KEYS,
            "left",
        )
        metrics = metrics.withColumn(
            "mutual_info", F.coalesce("by_value", "mutual_info")
        )
    kind = (
        F.when(F.col("feature").isin(categorical_cols), "category")
        .otherwise("number")
        .alias("kind")
    )
    return metrics.select(
        *_FEATURE_TARGET_KEYS, kind, "iv", "psi", lift, "mutual_info", "missing_share"
    )


def pivot_iv_by_horizon(profile: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Pivot information values to one column per target and rank features by the first target's IV."""
    iv_names = {
        target.column: target.column.replace("target", "iv") for target in targets
    }
    pivoted = (
        profile.filter(F.col("target").isin(*iv_names))
        .groupBy("feature")
        .pivot("target", list(iv_names))
        .max("iv")
        .withColumnsRenamed(iv_names)
    )
    primary_iv = F.col(next(iter(iv_names.values())))
    return with_global_row_number(
        pivoted, [primary_iv.isNull(), -primary_iv, F.col("feature")], "iv_rank"
    )

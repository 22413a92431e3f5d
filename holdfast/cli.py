"""Predict customer attrition, explain the risk drivers and prioritize outreach."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import (
    monthly,
    outcomes,
    profiling,
    publishing,
    restatement,
    retention,
    scoring,
    stages,
    training,
)
from holdfast.ml.model import Boosting
from holdfast.operators.call_audit import call_feed_audit
from holdfast.operators.prioritization import MIN_OUTREACH_VOLUME
from holdfast.operators.profiling import get_candidate_features
from holdfast.operators.quality import validate_sources
from holdfast.operators.targets import EVENT_STATUSES, Target
from holdfast.panels import MASTER
from holdfast.periods import DEFAULT_CALENDAR, DEFAULT_HORIZON, HORIZONS, Calendar
from holdfast.plans import get_named_queries
from holdfast.session import build_session
from holdfast.sources.catalog import CatalogWarehouse
from holdfast.sources.delimited import read_program_tiers
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import feeds
from holdfast.streaming.live_table import LiveTable

_CALENDAR_OPTIONS = {
    "anchor_date": "day from which the ownership history is trusted",
    "first_month": "first month of the feature panels",
    "call_cutover": "day on which the new phone system took over",
}

_PRIORITY_DISPLAY_COLUMNS = (
    "priority_rank",
    "org_id",
    "combined_score",
    "primary_reason",
    "journey_id",
)

_FEEDS: dict[str, Callable[[Sources, Calendar], feeds.Feed]] = {
    "declines": lambda sources, calendar: feeds.monthly_declines(),
    "credit-risk": lambda sources, calendar: feeds.credit_risk(),
    "account-state": lambda sources, calendar: feeds.account_state(),
    "call-sentiment": lambda sources, calendar: feeds.call_sentiment(
        sources["support_cases"], calendar.call_cutover
    ),
}


def _open_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if options.source_namespace:
        sources = Sources.from_catalog(spark, options.source_namespace)
    else:
        sources = Sources.from_folder(spark, options.sources)
    sources = sources.replacing(
        **{source: spark.table(name) for source, name in options.table}
    )
    for source, name in options.archive:
        sources = sources.with_archives(source, spark.table(name))
    if options.tier_file:
        sources = sources.replacing(
            program_tiers=read_program_tiers(spark, options.tier_file)
        )
    return sources.as_known_on(options.run_date) if options.as_known_then else sources


class Commands:
    """CLI subcommand handlers. Each returns a DataFrame to display."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.options = options
        self.warehouse = Warehouse(
            spark, options.target, options.by_month, options.keep_versions
        )
        if "run_date" in options:
            dates = {name: getattr(options, name) for name in _CALENDAR_OPTIONS}
            self.calendar = Calendar(options.run_date, **dates)
            self.sources = _open_sources(spark, options)

    def _boosting(self) -> Boosting:
        return Boosting(
            self.options.trees, max_training_rows=self.options.max_training_rows
        )

    def _live_table(self) -> LiveTable:
        return LiveTable(
            self.warehouse, _FEEDS[self.options.feed](self.sources, self.calendar)
        )

    def validate(self) -> DataFrame:
        """Count the source rows that jobs would drop or double-count."""
        return validate_sources(self.sources)

    def audit(self) -> DataFrame:
        """Audit all call records and store the reasons for exclusion from the call history."""
        calls = self.sources["voice_calls"]
        cases = self.sources["support_cases"]
        audit = self.warehouse.replace(
            "call_feed_audit", call_feed_audit(calls, cases, self.calendar.call_cutover)
        )
        self.warehouse.export_csv("call_feed_audit", audit.orderBy("feed", "period"))
        return audit.orderBy("period", "feed", ascending=False)

    def build(self) -> DataFrame:
        """Rebuild the stage tables, from attrition status to model features."""
        first_stage = self.options.first_stage
        return stages.rebuild_stages(
            self.sources, self.warehouse, self.calendar, first_stage
        )

    def profile(self) -> DataFrame:
        """Profile the stored features against the attrition targets."""
        master_df = self.warehouse.read(MASTER)
        features = (
            get_candidate_features(master_df)
            if self.options.all_features
            else profiling.PROFILED_FEATURES
        )
        metrics = profiling.build_feature_profile(
            self.warehouse,
            features=features,
            max_negatives=self.options.max_negatives,
            table=master_df,
        )
        return metrics.orderBy("iv", ascending=False)

    def train(self) -> DataFrame:
        """Train, store and evaluate attrition models on the stored features."""
        options = self.options
        targets = [Target(kind, options.horizon) for kind in options.kinds]
        training.train_models(
            self.warehouse, targets, options.exclude, self._boosting()
        )
        return training.compute_holdout_metrics(self.warehouse, targets).drop("lift")

    def score(self) -> DataFrame:
        """Score the latest month with the stored models and publish the outreach list."""
        options = self.options
        predictions = scoring.score_latest_snapshot(
            self.sources,
            self.warehouse,
            self.calendar,
            options.horizon,
            options.min_volume,
        )
        return predictions.select(*_PRIORITY_DISPLAY_COLUMNS).orderBy("priority_rank")

    def backfill(self) -> DataFrame:
        """Backfill the score history for all past months using the stored models."""
        history = scoring.backfill_score_history(
            self.sources, self.warehouse, self.calendar, self.options.horizon
        )
        return (
            history.groupBy("cohort_month")
            .count()
            .orderBy("cohort_month", ascending=False)
        )

    def outcomes(self) -> DataFrame:
        """Evaluate historical risk tiers and escalations against actual outcomes."""
        metrics = outcomes.build_escalation_outcomes(
            self.warehouse, self.calendar, self.options.horizon
        )
        return metrics.filter("period = 'All'").orderBy("tier", "escalation")

    def restate(self) -> DataFrame:
        """Replace the published status table and report how past statuses changed."""
        changes = restatement.republish_status(
            self.sources, self.warehouse, self.calendar, self.options.name
        )
        return changes.filter("old_status != new_status").orderBy(
            "month_end", "orgs", ascending=False
        )

    def restore(self) -> DataFrame:
        """Restore a published table to another stored version."""
        namespace, _, table = self.options.name.rpartition(".")
        return CatalogWarehouse.over(self.warehouse, namespace, [table]).publish(
            table, self.options.version
        )

    def releases(self) -> DataFrame:
        """List releases (sets of tables published together), or roll all tables back to one."""
        catalog = publishing.to_catalog_warehouse(
            self.warehouse, self.options.namespace
        )
        if self.options.restore is not None:
            catalog.restore_release(self.options.restore)
        return publishing.list_releases(catalog)

    def compact(self) -> DataFrame:
        """Compact the score history by copying active partitions out of mostly superseded versions."""
        freed_versions = self.warehouse.compact_partitions(
            scoring.history_name(self.options.horizon), "cohort_month"
        )
        return self.warehouse.spark.createDataFrame(
            list(zip(freed_versions)), "freed_version int"
        )

    def compare(self) -> DataFrame:
        """Count differences between two versions of a stage table by month and column."""
        options = self.options
        changes = restatement.compare_stage(
            self.warehouse, options.stage, options.old, options.new
        )
        return changes.orderBy("changed", ascending=False)

    def retention(self) -> DataFrame:
        """List the stored versions, and export those that can be deleted."""
        versions = retention.review_versions(self.warehouse, self.options.keep)
        return (
            versions.groupBy("state")
            .agg({"*": "count", "bytes": "sum"})
            .orderBy("state")
        )

    def publish(self) -> DataFrame:
        """Rebuild the stages and the outreach list as catalog tables, using the stored models."""
        options = self.options
        thresholds = options.min_volume, options.min_share
        outreach = publishing.publish_catalog_tables(
            self.sources,
            self.warehouse,
            options.namespace,
            self.calendar,
            options.horizon,
            *thresholds,
        )
        return outreach.select(*_PRIORITY_DISPLAY_COLUMNS).orderBy("priority_rank")

    def run(self) -> DataFrame:
        """Run the monthly pipeline: build, profile, train and score."""
        options = self.options
        return monthly.run_monthly_pipeline(
            self.sources,
            self.warehouse,
            self.calendar,
            options.horizon,
            options.exclude,
            options.min_volume,
            self._boosting(),
        )

    def stream(self) -> DataFrame:
        """Ingest new files into a live table."""
        table = self._live_table()
        if self.options.rebuild:
            table.rebuild(self.options.arrivals)
        table.start(
            self.options.arrivals, interval=self.options.interval
        ).awaitTermination()
        return table.read()

    def reconcile(self) -> DataFrame:
        """Count differences between a live table and a recomputation from the full source extract."""
        table = self._live_table()
        return table.reconcile(self.sources[table.feed.source])

    def query(self) -> DataFrame:
        """Run a named query and store its result as queries/<name>."""
        options, name = self.options, self.options.name
        if (
            not options.sources
            or options.table
            or options.archive
            or options.as_known_then
        ):
            raise ValueError(
                "a ready-made query reads the folder given as --sources, and nothing else"
            )
        query = get_named_queries()[name]
        accepts_calendar = "calendar" in inspect.signature(query).parameters
        query_kwargs = {"calendar": self.calendar} if accepts_calendar else {}
        result_df = query(self.warehouse.spark, self.options.sources, **query_kwargs)
        return self.warehouse.replace(f"queries/{name}", result_df)


def _source_and_name(text: str) -> tuple[str, str]:
    source, _, name = text.partition("=")
    if source not in SCHEMAS or not name:
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=NAME with one of these sources: {', '.join(SCHEMAS)}"
        )
    return source, name


def _build_parser() -> argparse.ArgumentParser:
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--target", required=True, help="folder for tables, models and exports"
    )
    storage.add_argument(
        "--by-month", action="store_true", help="partition tables by month"
    )
    storage.add_argument(
        "--keep-versions",
        type=int,
        help="remove this run's own versions beyond so many",
    )

    shared = argparse.ArgumentParser(add_help=False, parents=[storage])
    source_group = shared.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sources", help="folder of the raw Parquet tables")
    source_group.add_argument(
        "--source-namespace", help="catalog namespace of the raw tables"
    )
    table_kwargs = {
        "type": _source_and_name,
        "action": "append",
        "default": [],
        "metavar": "SOURCE=NAME",
    }
    shared.add_argument(
        "--table",
        **table_kwargs,
        help="catalog table to read in place of a source table",
    )
    shared.add_argument(
        "--archive",
        **table_kwargs,
        help="catalog table whose rows count with a source table's",
    )
    shared.add_argument(
        "--as-known-then",
        action="store_true",
        help="leave out activity and receivables from after the run date",
    )
    shared.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="day the sources were extracted",
    )
    for name, help_text in _CALENDAR_OPTIONS.items():
        shared.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat,
            default=getattr(DEFAULT_CALENDAR, name),
            help=f"{help_text} (default: %(default)s)",
        )
    shared.add_argument(
        "--tier-file", help="tab-separated list to use for the program tiers"
    )

    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        method: Callable[[Commands], DataFrame],
        parent_parser: argparse.ArgumentParser = shared,
    ) -> argparse.ArgumentParser:
        summary = method.__doc__
        subparser = subparsers.add_parser(
            method.__name__, parents=[parent_parser], help=summary, description=summary
        )
        subparser.set_defaults(method=method)
        return subparser

    add_command(Commands.validate)
    build = add_command(Commands.build)
    profile = add_command(Commands.profile)
    train = add_command(Commands.train)
    score = add_command(Commands.score)
    run = add_command(Commands.run)
    backfill = add_command(Commands.backfill)
    publish = add_command(Commands.publish)
    stream = add_command(Commands.stream)
    query = add_command(Commands.query)
    add_command(Commands.audit)
    outcomes_parser = add_command(Commands.outcomes)
    restate = add_command(Commands.restate)
    restore = add_command(Commands.restore, storage)
    retention_parser = add_command(Commands.retention, storage)
    releases = add_command(Commands.releases, storage)
    compact = add_command(Commands.compact, storage)
    compare = add_command(Commands.compare, storage)
    reconcile = add_command(Commands.reconcile)

    build.add_argument(
        "--first-stage", type=int, default=1, help="keep the stages before this one"
    )
    profile.add_argument(
        "--all-features", action="store_true", help="rate all of the master table"
    )
    profile.add_argument(
        "--max-negatives", type=int, help="thin out the negative training rows"
    )
    train.add_argument(
        "--kinds", nargs="+", choices=EVENT_STATUSES, default=["HARD", "SILENT"]
    )
    for command in (train, score, run, backfill, publish, outcomes_parser, compact):
        command.add_argument(
            "--horizon", type=int, choices=HORIZONS, default=DEFAULT_HORIZON
        )
    for command in (train, run):
        command.add_argument(
            "--exclude", help="CSV list of organizations not to train on"
        )
        command.add_argument(
            "--trees", type=int, default=Boosting.trees, help="trees per model"
        )
        command.add_argument(
            "--max-training-rows", type=int, help="fit on a sample of so many rows"
        )
    for command in (publish, releases):
        command.add_argument(
            "--namespace", required=True, help="catalog namespace for the tables"
        )
    publish.add_argument(
        "--min-share",
        type=float,
        default=0.0,
        help="least share of its rows that a table keeps",
    )
    releases.add_argument(
        "--restore", type=int, metavar="RELEASE", help="release to go back to"
    )
    compare.add_argument("stage", choices=[stage.table for stage in stages.STAGES])
    compare.add_argument("old", type=int, help="the earlier version")
    compare.add_argument(
        "new", type=int, nargs="?", help="the later version (default: the newest)"
    )
    for command in (score, run, publish):
        command.add_argument(
            "--min-volume",
            type=float,
            default=MIN_OUTREACH_VOLUME,
            help="least gallons to contact",
        )
    for command in (restate, restore):
        command.add_argument(
            "name", help="full name of the published table, as in retention.org_status"
        )
    restore.add_argument("version", type=int)
    retention_parser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="versions to keep readable (default: %(default)s)",
    )
    for command in (stream, reconcile):
        command.add_argument("feed", choices=_FEEDS)
    stream.add_argument(
        "--rebuild", action="store_true", help="first replace the table from all files"
    )
    stream.add_argument(
        "--arrivals", required=True, help="folder in which new files appear"
    )
    stream.add_argument(
        "--interval", help="keep running and poll this often, as in '5 minutes'"
    )
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.method(Commands(spark, options)).show(30, truncate=60)

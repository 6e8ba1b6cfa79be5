"""Load, store and analyse record collections with Apache Spark.

Settings such as --jdbc-url can also be set through environment variables (WAXLEDGER_JDBC_URL).
Database credentials are read only from WAXLEDGER_JDBC_USER and WAXLEDGER_JDBC_PASSWORD.
"""

from __future__ import annotations

import ast
import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession

from waxledger import catalog
from waxledger.plans import (
    dashboards,
    delivery,
    flat_refresh,
    intake,
    loading,
    merging,
    overview,
    pruning,
    refresh,
)
from waxledger.runtime.scratch import scratch_scope
from waxledger.runtime.session import build_session
from waxledger.runtime.settings import MissingSettingsError, require_settings
from waxledger.schema import FLAT_COLLECTION
from waxledger.sources.database import Database
from waxledger.sources.dialects import KeyMatch
from waxledger.sources.landing import FORMATS, LandingZone
from waxledger.sources.warehouse import Warehouse
from waxledger.streaming import feed, runs, tables

_ENVIRONMENT_PREFIX = "WAXLEDGER_"
_MAX_PRINTED_RUNS = 100

_SETTINGS = {
    "landing": "folder of landed files",
    "warehouse": "location of the tables",
    "output": "folder to write the result to",
    "jdbc_url": "JDBC URL of the database",
}

_STREAMS = {
    "refresh": tables.start_refresh,
    "run-completion": runs.start_run_completion,
    "latest-items": feed.start_latest_items,
    "load-progress": feed.start_load_progress,
    "new-releases": feed.start_new_releases,
    "genre-counts": feed.start_genre_counts,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in catalog.discover_reports().items():
            print(f"{name:28}{inspect.getdoc(report).splitlines()[0]}")
        return 0
    try:
        require_settings(**{_to_flag(name): getattr(args, name) for name in args.needs})
        spark = SparkSession.getActiveSession() or build_session(args.master)
        with scratch_scope(spark):
            args.run(spark, args)
    except MissingSettingsError as error:
        print(f"waxledger {args.command}: {error}", file=sys.stderr)
        return 2
    return 0


def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge landed pages into the tables, stopping each run at its first invalid item."""
    report = loading.run_load(
        spark, _build_landing(args), args.warehouse, args.load_time, args.fold_keys
    )
    print(f"Loaded {report.items_loaded} items as version {report.tables.version}.")
    _print_stopped_runs(report.stopped_runs)


def _strict_load(spark: SparkSession, args: Namespace) -> None:
    """Merge only the runs that are complete and have no invalid items."""
    report = loading.run_strict_load(
        spark, _build_landing(args), args.warehouse, args.load_time
    )
    for name, counts in report.counts.items():
        print(f"{name}: {counts.rows_matched} matched, {counts.rows_inserted} inserted")
    _print_runs(report.refused_runs, lambda run: f"refused: {', '.join(run.reasons)}")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply new runs from the item feed and record them in the run ledger."""
    report = refresh.run_refresh(
        spark, _build_landing(args), args.warehouse, args.load_time, args.fold_keys
    )
    print(f"The ledger holds {report.tables.read(refresh.RUN_LEDGER).count()} runs.")
    late_counts_df = report.late_items.groupBy("run_id").count()
    _print_runs(
        late_counts_df,
        lambda run: f"has {run['count']} items that landed after it was applied",
    )


def _refresh_flat(spark: SparkSession, args: Namespace) -> None:
    """Merge the item feed, update the flat collection and log its changed rows."""
    result = flat_refresh.run_flat_refresh(
        spark, _build_landing(args), args.warehouse, args.load_time
    )
    print(f"Refresh {result.refresh_id} logged {result.changes.count()} changes.")


def _build_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse landed pages into the item feed and print its path."""
    print(intake.run_feed_build(spark, _build_landing(args), args.warehouse))


def _prune(spark: SparkSession, args: Namespace) -> None:
    """Delete items that are no longer in their collection, and any rows this orphans."""
    print(
        f"Pruned as version {pruning.run_prune(spark, _build_landing(args), args.warehouse).version}."
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the full item feed into the tables."""
    warehouse = merging.run_merge(
        spark,
        _build_landing(args),
        args.warehouse,
        args.load_time,
        fold_keys=args.fold_keys,
    )
    print(f"Merged as version {warehouse.version}.")


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine corrupt pages and invalid items without loading any data."""
    intake.run_page_scan(spark, _build_landing(args), args.warehouse).groupBy(
        "outcome"
    ).count().show()
    intake.run_quarantine(spark, _build_landing(args), args.warehouse).groupBy(
        "reason"
    ).count().show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update tables incrementally as files land, resuming from the last checkpoint."""
    _STREAMS[args.job](
        spark, _build_landing(args), args.warehouse, args.interval
    ).awaitTermination()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the tables in a database and verify that they were written completely."""
    volumes_df = delivery.run_publish(
        spark, args.warehouse, _build_database(spark, args)
    )
    volumes_df.select("table_name", "row_count").distinct().orderBy("table_name").show()


def _merge_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert the item feed into a database."""
    database = _build_database(spark, args)
    delivery.run_database_merge(
        spark, _build_landing(args), database, args.load_time, args.keys
    ).show()


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Merge landed pages directly into a database, stopping each run at its first invalid item."""
    database = _build_database(spark, args)
    report = delivery.run_database_load(
        spark, _build_landing(args), database, args.load_time, args.keys
    )
    print(f"Loaded {report.items_loaded} items.")
    _print_stopped_runs(report.stopped_runs)


def _publish_flat(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the flat collection in a database."""
    published_df = delivery.run_flat_publish(
        spark, args.warehouse, _build_database(spark, args), args.name
    )
    print(f"The database holds {published_df.count()} items.")


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write the wide table for dashboard tools and print its path."""
    print(dashboards.run_extract(spark, args.warehouse, args.output))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or rehearsal by name."""
    _write_or_show(
        catalog.discover_reports()[args.name](spark, args.warehouse, **dict(args.set)),
        args,
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the tables and the flat collection view."""
    overview.register_views(spark, args.warehouse)
    _write_or_show(spark.sql(args.query), args)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List folders referenced only by old table versions or left behind by failed jobs."""
    warehouse = Warehouse.open(spark, args.warehouse)
    for folder in (
        *warehouse.superseded_folders(args.keep),
        *warehouse.abandoned_folders(),
    ):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="waxledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the reports and rehearsals.")

    def add_command(
        name: str, handler: Callable[..., None], *required_settings: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, needs=required_settings)
        for setting in required_settings:
            subparser.add_argument(
                _to_flag(setting),
                default=_get_env_setting(setting),
                help=_SETTINGS[setting],
            )
        if "landing" in required_settings:
            subparser.add_argument(
                "--format", choices=FORMATS, default="json", help="of landed files"
            )
        if handler in (_load, _refresh, _merge):
            subparser.add_argument(
                "--fold-keys",
                action="store_true",
                help="ignore case and trailing spaces in keys",
            )
        if handler in (_load_database, _merge_database):
            default_match = (
                KeyMatch.IGNORE_CASE if handler is _load_database else KeyMatch.EXACT
            )
            modes = ", ".join(match.value for match in KeyMatch)
            subparser.add_argument(
                "--keys",
                type=KeyMatch,
                default=default_match,
                help=f"how they match: {modes}",
            )
        if "landing" in required_settings and handler not in (
            _quarantine,
            _stream,
            _build_feed,
            _prune,
        ):
            now = datetime.now(timezone.utc)
            subparser.add_argument(
                "--load-time",
                type=datetime.fromisoformat,
                default=now,
                help="UTC; now by default",
            )
        if "jdbc_url" in required_settings:
            subparser.add_argument(
                "--prefix", default=delivery.DEFAULT_PREFIX, help="of table names"
            )
        if handler in (_report, _sql):
            subparser.add_argument(
                "--output", help="new folder for the whole result, as Parquet"
            )
            subparser.add_argument(
                "--rows", type=int, default=100, help="to print without --output"
            )
        return subparser

    add_command("load", _load, "landing", "warehouse")
    add_command("strict-load", _strict_load, "landing", "warehouse")
    add_command("refresh", _refresh, "landing", "warehouse")
    add_command("refresh-flat", _refresh_flat, "landing", "warehouse")
    add_command("merge", _merge, "landing", "warehouse")
    add_command("build-feed", _build_feed, "landing", "warehouse")
    add_command("prune", _prune, "landing", "warehouse")
    add_command("quarantine", _quarantine, "landing", "warehouse")
    stream_parser = add_command("stream", _stream, "landing", "warehouse")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or so'
    )
    add_command("publish", _publish, "warehouse", "jdbc_url")
    add_command("publish-flat", _publish_flat, "warehouse", "jdbc_url").add_argument(
        "--name", default=FLAT_COLLECTION.name, help="of the table, after the prefix"
    )
    add_command("load-database", _load_database, "landing", "jdbc_url")
    add_command("merge-database", _merge_database, "landing", "jdbc_url")
    add_command("extract", _extract, "warehouse", "output")
    report_parser = add_command("report", _report, "warehouse")
    report_parser.add_argument(
        "name", choices=catalog.discover_reports(), metavar="NAME"
    )
    report_parser.add_argument(
        "--set",
        action="append",
        type=_parse_parameter,
        default=[],
        metavar="PARAMETER=VALUE",
        help="such as year=2026, hold_out_every=None or as_of=2025-06-01",
    )
    add_command("sql", _sql, "warehouse").add_argument("query")
    add_command("superseded", _superseded, "warehouse").add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many of the latest versions stay readable",
    )
    return parser


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse a ``name=value`` report parameter whose value is a Python literal or an ISO datetime."""
    name, value = assignment.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, datetime.fromisoformat(value)


def _print_stopped_runs(runs_df: DataFrame) -> None:
    template = "stopped at page {stop_page}, position {stop_pos}: {stop_reason}"
    _print_runs(runs_df, lambda run: template.format(**run.asDict()))


def _print_runs(runs_df: DataFrame, format_run: Callable[[Row], str]) -> None:
    first_runs = runs_df.orderBy("run_id").take(_MAX_PRINTED_RUNS)
    for run in first_runs:
        print(f"Run {run.run_id} {format_run(run)}")
    if len(first_runs) == _MAX_PRINTED_RUNS:
        print(f"These are the first of {runs_df.count()} such runs.")


def _to_flag(setting: str) -> str:
    return "--" + setting.replace("_", "-")


def _get_env_setting(setting: str) -> str | None:
    return os.environ.get(_ENVIRONMENT_PREFIX + setting.upper())


def _build_landing(args: Namespace) -> LandingZone:
    return LandingZone(args.landing, args.format)


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    env_values = {
        name: _get_env_setting(f"jdbc_{name}") for name in ("user", "password")
    }
    credentials = {name: value for name, value in env_values.items() if value}
    return Database(spark, args.jdbc_url, args.prefix, credentials)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)

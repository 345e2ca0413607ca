"""Command-line interface for scheduled and manual runs. See ``python -m dewline --help``."""

import argparse
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.columns import column
from dewline.functions.times import start_of_hour, utc_now
from dewline.operators.monitoring import hour_file_status, latest_load
from dewline.plans import maintenance, reconciliation, runs, stages, tasks, training
from dewline.queries.catalog import all_queries
from dewline.queries.workspace import KEEP_DIR_SETTING
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import STAGES
from dewline.session import build_session
from dewline.sources.landing import LandingZone
from dewline.sources.warehouse import Warehouse
from dewline.streaming import readings, summaries, totals
from dewline.streaming.ingest import process_files
from dewline.streaming.runner import StreamOptions

Handler = Callable[[SparkSession, argparse.Namespace], None]

_STAGES_BY_NAME = dict(
    zip(("ingest", "transform", "validate", "load", "report"), STAGES, strict=True)
)
_STREAMS = (
    "ingest",
    "alerts",
    "first_arrivals",
    "rolling_means",
    "calibrated",
    "hourly_means",
    "sliding_weeks",
    "device_state",
    "sessions",
    "quality_counters",
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    args.handler(build_session(f"dewline {args.command}"), args)


def _run_hour(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, transform, validate, load and report one hourly file."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    _print_outcome(
        runs.run_hour(
            landing, warehouse, args.hour, args.now or utc_now(), _rules(args)
        )
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill all unprocessed hours in a range in one job."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    now = args.now or utc_now()
    _print_outcome(
        runs.catch_up(
            landing,
            warehouse,
            args.first,
            args.last,
            now,
            _rules(args),
            args.hours_per_commit,
        )
    )


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform the files in a range and show validation issues without loading anything."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    _show(
        runs.dry_run(
            landing,
            warehouse,
            args.first,
            args.last,
            args.now or utc_now(),
            _rules(args),
        )
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one stage for one hour as a standalone task."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    has_run = tasks.run_stage(
        _STAGES_BY_NAME[args.stage],
        landing,
        warehouse,
        args.hour,
        args.now or utc_now(),
        _rules(args),
    )
    print("done" if has_run else "nothing to do")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream hourly files or table commits. Each job except ingest writes to the warehouse table of the same name."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    rules = _rules(args)
    checkpoint = args.checkpoint or warehouse.folder.path(f"checkpoints/{args.job}")
    options = StreamOptions(checkpoint, args.every, args.max_files)
    table = warehouse.table(args.job)
    match args.job:
        case "ingest":
            stream = process_files(
                landing, warehouse, options, rules, lambda: args.now or utc_now()
            )
        case "alerts":
            stream = readings.raise_alerts(landing, table, options, rules)
        case "first_arrivals":
            stream = readings.deduplicate(landing, table, options)
        case "rolling_means":
            stream = readings.carry_rolling_means(
                landing, table, warehouse.table("recent_values"), options, rules
            )
        case "calibrated":
            stream = readings.calibrate_with_current_config(
                landing, table, options, rules
            )
        case "hourly_means":
            stream = totals.track_hourly_means(landing, table, options, rules)
        case "sliding_weeks":
            stream = totals.track_sliding_weeks(warehouse.telemetry, table, options)
        case "device_state":
            stream = summaries.track_device_state(landing, table, options)
        case "sessions":
            stream = summaries.track_sessions(landing, table, options)
        case "quality_counters":
            stream = summaries.track_quality(landing, table, options)
    stream.awaitTermination()


def _show_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the hours that need attention, the run history and the table's latest commit."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    status_df = hour_file_status(
        landing.listing(), warehouse.ledger.read(), warehouse.stage_times.read()
    )
    _show(
        status_df.filter("status <> 'processed'")
        .select("batch_hour", "status")
        .orderBy("batch_hour", ascending=False)
    )
    _show(warehouse.run_history.read().orderBy("batch_hour", ascending=False))
    if warehouse.load_log.exists():
        _show(latest_load(warehouse.load_log.read()))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile each hourly file against the table and save the missing readings for replay."""
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    source_df = landing.read_hours(
        landing.landed_hours(start_of_hour(args.first), start_of_hour(args.last))
    )
    target_df = reconciliation.read_rows_to_reconcile(source_df, warehouse.telemetry)
    _show(
        reconciliation.reconcile(
            source_df, target_df, warehouse.ledger.read(), args.replay
        ).orderBy("batch_hour")
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files into larger ones."""
    with _maintenance_context(spark, args) as warehouse:
        maintenance.compact(
            warehouse.table(args.table),
            args.dates,
            args.target_mb * 1024 * 1024,
            args.now,
        )


def _compact_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the ledger, run history, stage times and load log."""
    with _maintenance_context(spark, args) as warehouse:
        for journal in (warehouse.ledger, warehouse.run_history, warehouse.stage_times):
            journal.compact()
        maintenance.compact(warehouse.load_log, now=args.now)


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one row per key and quarantine rows with a missing key."""
    with _maintenance_context(spark, args) as warehouse:
        maintenance.deduplicate(
            warehouse.telemetry, warehouse.table("keyless"), args.now
        )


def _reflag_anomalies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new anomaly thresholds to the stored rows."""
    with _maintenance_context(spark, args) as warehouse:
        print(
            f"{maintenance.reflag(warehouse.telemetry, _rules(args), args.now).count()} flags changed"
        )


def _refresh_means(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute daily and rolling means over each device's whole history."""
    with _maintenance_context(spark, args) as warehouse:
        maintenance.refresh_means(
            warehouse.telemetry, _rules(args), args.now, args.since
        )


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the per-device daily summary."""
    warehouse = Warehouse(spark, args.warehouse)
    dates = maintenance.update_daily_summary(
        warehouse.telemetry, warehouse.table("daily_summary"), args.now
    )
    print(f"{len(dates)} dates recomputed")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the device models to the stored history, and save them in the warehouse."""
    training.train_models(
        Warehouse(spark, args.warehouse),
        args.since,
        args.now or utc_now(),
        _rules(args),
    )


def _expire_commits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop old commits from the load log."""
    with _maintenance_context(spark, args) as warehouse:
        log_df = maintenance.expire_loads(
            warehouse.load_log, args.before, args.retain, args.now
        )
        print(f"{log_df.filter('expired').count()} commits expired")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of archived tables."""
    if args.keep:
        spark = spark.newSession()
        spark.conf.set(KEEP_DIR_SETTING, args.keep)
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    iso_datetime = datetime.fromisoformat
    warehouse, landing, hours, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the tables and reports"
    )
    warehouse.add_argument(
        "--now",
        type=iso_datetime,
        help="the clock for audit columns (default: the UTC time)",
    )
    landing.add_argument(
        "--landing",
        required=True,
        help="folder that holds raw/telemetry and raw/config",
    )
    hours.add_argument(
        "first", type=iso_datetime, help="the first hour, as 2025-03-03T06"
    )
    hours.add_argument("last", type=iso_datetime, help="the last hour")
    for name in ("hot", "cold", "dry"):
        rules.add_argument(
            f"--{name}",
            type=float,
            default=getattr(DEFAULT_RULES, name),
            help=f"{name} threshold",
        )
    rules.add_argument(
        "--rolling-rows",
        type=int,
        default=DEFAULT_RULES.rolling_rows,
        help="rows per rolling mean",
    )

    parser = argparse.ArgumentParser(
        prog="dewline", description="Spark jobs for sensor telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("run-hour", _run_hour, landing, warehouse, rules).add_argument(
        "hour", type=iso_datetime, help="as 2025-03-03T06"
    )
    add_command("dry-run", _dry_run, landing, warehouse, hours, rules)

    catch_up = add_command("catch-up", _catch_up, landing, warehouse, hours, rules)
    catch_up.add_argument(
        "--hours-per-commit", type=int, help="load in steps of this many hours"
    )

    stage = add_command("stage", _stage, landing, warehouse, rules)
    stage.add_argument("stage", choices=_STAGES_BY_NAME)
    stage.add_argument("hour", type=iso_datetime, help="as 2025-03-03T06")

    stream = add_command("stream", _run_stream, landing, warehouse, rules)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--checkpoint",
        help="folder of the stream's checkpoint (default: in the warehouse)",
    )
    stream.add_argument(
        "--every", help="keep running with this trigger interval, as '1 minute'"
    )
    stream.add_argument(
        "--max-files",
        type=int,
        help="files per micro-batch; an hour in parts counts as one",
    )

    add_command("status", _show_status, landing, warehouse)

    reconcile = add_command("reconcile", _reconcile, landing, warehouse, hours)
    reconcile.add_argument(
        "--replay",
        required=True,
        help="a new folder for the readings that the table lacks",
    )

    compact = add_command("compact", _compact, warehouse)
    compact.add_argument(
        "--table",
        default="telemetry",
        help="any table of the warehouse (default: %(default)s)",
    )
    compact.add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs="+",
        help="default: all that several loads wrote",
    )
    compact.add_argument("--target-mb", type=int, default=512, help="target file size")

    add_command("compact-logs", _compact_logs, warehouse)
    add_command("deduplicate", _deduplicate, warehouse)
    add_command("reflag", _reflag_anomalies, warehouse, rules)
    add_command("summarize", _summarize, warehouse)

    refresh = add_command("refresh-means", _refresh_means, warehouse, rules)
    refresh.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="leave earlier dates as they are",
    )

    train = add_command("train", _train, warehouse, rules)
    train.add_argument(
        "--since",
        type=iso_datetime,
        default=datetime.min,
        help="learn from this time up to --now",
    )

    expire = add_command("expire", _expire_commits, warehouse)
    expire.add_argument(
        "--before",
        type=iso_datetime,
        required=True,
        help="expire commits before this time",
    )
    expire.add_argument(
        "--retain", type=int, default=5, help="the newest commits, which never expire"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of the archived tables")
    query.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet (default: show it)",
    )
    query.add_argument(
        "--keep",
        help="a folder in which to keep the tables, reports and models that the query writes",
    )
    return parser


@contextmanager
def _maintenance_context(
    spark: SparkSession, args: argparse.Namespace
) -> Iterator[Warehouse]:
    """Recover the last run and yield the warehouse, then record the block's commit in the load log."""
    warehouse = Warehouse(spark, args.warehouse)
    runs.recover_last_run(warehouse)
    stages.update_load_log(warehouse)
    yield warehouse
    stages.update_load_log(warehouse)


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(args.hot, args.cold, args.dry, args.rolling_rows)


def _print_outcome(result: runs.RunResult) -> None:
    print(f"{len(result.loaded)} hours loaded, {len(result.skipped)} skipped")
    for first, last in result.missing:
        print(f"no file for {first}" + (f" to {last}" if last > first else ""))


def _show(df: DataFrame) -> None:
    """Print every row without truncation, fetching one partition at a time."""
    print("|".join(df.columns))
    for row in df.select(
        *(column(name).cast("string") for name in df.columns)
    ).toLocalIterator():
        print("|".join("NULL" if value is None else value for value in row))
    print()

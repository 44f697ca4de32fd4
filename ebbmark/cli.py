"""Load, inspect and publish a warehouse of economic time series."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ebbmark.jobs import monitoring, publishing, rebuild
from ebbmark.jobs.load import LoadFailed, run_load
from ebbmark.operators.marks import fetch_plan
from ebbmark.operators.vintages import facts_as_of
from ebbmark.plans.index import QUERIES
from ebbmark.schemas import RESPONSES
from ebbmark.session import build_session
from ebbmark.sources.catalog import read_catalog, read_mapping, create_series_ids_df
from ebbmark.sources.data_folder import DataFolder
from ebbmark.sources.landing import read_response_batch
from ebbmark.streaming import raw_log, responses
from ebbmark.streaming.runner import read_folder_stream, read_raw_log_stream
from ebbmark.warehouse.snapshots import SnapshotStore
from ebbmark.warehouse.warehouse import DEFAULT_BUCKETS, Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_RAW_LOG_STREAMS = {
    "revision-events": raw_log.start_revision_events,
    "latest-values": raw_log.start_latest_values,
    "macro-regime": raw_log.start_macro_regime,
    "daily-volume": raw_log.start_daily_volume,
}

# Shared argument definitions; each command lists the ones it accepts.
_ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse, which all executors can reach"},
    "statement": {"help": "a query over the tables and views"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that the command 'queries' lists",
    },
    "data": {
        "help": "folder with one NAME.parquet per table, such as a published snapshot"
    },
    "moment": {
        "type": datetime.fromisoformat,
        "help": "a date or time in UTC, such as 2025-03-01T12:00",
    },
    "job": {"choices": _RAW_LOG_STREAMS},
    "--observations": {
        "required": True,
        "help": "landed answers of the observations endpoint",
    },
    "--metadata": {"required": True, "help": "landed answers of the series endpoint"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "format of the landed files",
    },
    "--catalog": {
        "required": True,
        "help": "the list of series, as YAML, CSV, JSON lines or Parquet",
    },
    "--series": {
        "action": "append",
        "help": "load this series in place of the catalog's; may be repeated",
    },
    "--backfill": {"action": "store_true", "help": "ignore the high-water marks"},
    "--new-runs": {
        "action": "store_true",
        "help": "pass over the responses that earlier loads took in",
    },
    "--run-id": {
        "action": "append",
        "default": [],
        "help": "log this run even if it received nothing",
    },
    "--mapping": {
        "help": "series_id, economy and role of each series, for ids that don't read ECONOMY.CODE"
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "buckets of series in the tables that are created",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "validate and count, but write nothing",
    },
    "--skip-qa": {"action": "store_true", "help": "leave out the quality checks"},
    "--today": {
        "type": date.fromisoformat,
        "help": "the date that the checks measure against",
    },
    "--restore": {
        "metavar": "SNAPSHOT",
        "help": "start over from this snapshot, which is read in place",
    },
    "--to": {"required": True, "help": "folder that holds the snapshots"},
    "--every": {
        "help": "keep running with this interval, such as '1 minute', instead of ending once caught up"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing"
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to print (default: %(default)s)",
    },
}
_RESULT = ("--output", "--show")


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse, or bring an older one to the present schema."""
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    warehouse.migrate()
    if args.mapping:
        warehouse.roles.replace(read_mapping(spark, args.mapping))
    if args.restore:
        for name, table in warehouse.core_tables.items():
            table.restore(DataFolder(spark, args.restore).path(name))


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each catalogued series with the date from which to fetch it."""
    return fetch_plan(
        read_catalog(spark, args.catalog), Warehouse(spark, args.warehouse).facts.read()
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed responses, check their quality and flag changes of regime."""
    report = run_load(
        Warehouse(spark, args.warehouse),
        read_response_batch(spark, args.observations, args.metadata, args.format),
        read_catalog(spark, args.catalog),
        series=create_series_ids_df(spark, args.series) if args.series else None,
        announced=dict.fromkeys(args.run_id, datetime.now(UTC)),
        backfill=args.backfill,
        new_runs=args.new_runs,
        restamp=True,
        dry_run=args.dry_run,
        skip_qa=args.skip_qa,
        today=args.today,
    )
    return report.runs


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print the ten most recent runs."""
    monitoring.print_status(Warehouse(spark, args.warehouse).runs.read())


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality checks and list those that fail."""
    warehouse = Warehouse(spark, args.warehouse)
    series_summary = monitoring.summarize_facts(
        warehouse, args.today or datetime.now(UTC).date()
    )
    return monitoring.check_quality(warehouse, series_summary).where("NOT passed")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a SQL question. Statements that would write are refused."""
    return Warehouse(spark, args.warehouse).sql(args.statement)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Roll the facts forward by what the raw log has received since they were written."""
    rebuild.recover_facts(Warehouse(spark, args.warehouse))


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace the facts with a replay of the raw log."""
    rebuild.rebuild_facts(Warehouse(spark, args.warehouse))


def _as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give the facts as the raw log knew them at a past moment."""
    return facts_as_of(Warehouse(spark, args.warehouse).raw.read(), args.moment)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the four tables to a new snapshot, and print its folder."""
    print(
        publishing.publish_snapshot(
            Warehouse(spark, args.warehouse), SnapshotStore(spark, args.to)
        ).path
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's panels as a new snapshot, and print its folder."""
    print(
        publishing.refresh_dashboard(
            Warehouse(spark, args.warehouse), SnapshotStore(spark, args.to)
        ).path
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream landed responses into the raw log and the facts."""
    warehouse = Warehouse(spark, args.warehouse)
    landed = read_folder_stream(
        spark, args.observations, RESPONSES, file_format=args.format
    )
    responses.start_load(
        landed, read_catalog(spark, args.catalog), warehouse, args.every
    ).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a derived table current as the raw log grows."""
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    _RAW_LOG_STREAMS[args.job](
        read_raw_log_stream(warehouse), warehouse, args.every
    ).awaitTermination()


def _list_queries() -> None:
    """List the ready-made queries and what each returns."""
    for name, query in QUERIES.items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    return QUERIES[args.name](spark, args.data)


_LOAD_OPTIONS = (
    "--series",
    "--run-id",
    "--backfill",
    "--new-runs",
    "--dry-run",
    "--skip-qa",
    "--today",
)
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "init": (_init, ["warehouse", "--restore", "--mapping", "--buckets"]),
    "plan": (_plan, ["warehouse", "--catalog", *_RESULT]),
    "load": (
        _load,
        [
            "warehouse",
            "--observations",
            "--metadata",
            "--format",
            "--catalog",
            *_LOAD_OPTIONS,
            *_RESULT,
        ],
    ),
    "status": (_status, ["warehouse"]),
    "check": (_check, ["warehouse", "--today", *_RESULT]),
    "sql": (_sql, ["warehouse", "statement", *_RESULT]),
    "recover": (_recover, ["warehouse"]),
    "rebuild": (_rebuild, ["warehouse"]),
    "as-of": (_as_of, ["warehouse", "moment", *_RESULT]),
    "publish": (_publish, ["warehouse", "--to"]),
    "dashboard": (_dashboard, ["warehouse", "--to"]),
    "ingest": (
        _ingest,
        ["warehouse", "--observations", "--format", "--catalog", "--every"],
    ),
    "follow": (_follow, ["warehouse", "job", "--every", "--buckets"]),
    "query": (_query, ["name", "data", *_RESULT]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ebbmark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    commands.add_parser("queries", help=_list_queries.__doc__).set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load failed."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_queries:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s  %(levelname)-7s  %(message)s")
    logging.getLogger("ebbmark").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except LoadFailed:
        log.exception("the load failed; running it again will finish it")
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0

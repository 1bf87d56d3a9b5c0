"""The command line: `python -m tripflow <command>`. Results are printed as JSON lines."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FEED_BY_NAME
from tripflow.functions.times import OPTIONAL_TIME_PATTERNS, utc_now
from tripflow.operators.steps import SUCCESS
from tripflow.plans.archive import DEFAULT_RETENTION, expire_archive, replay_archive
from tripflow.plans.bindings import BY_NAME, BY_POSITION, Binding
from tripflow.plans.compaction import APPENDED_TABLES, compact
from tripflow.plans.file_outcomes import get_file_outcomes
from tripflow.plans.ingest import ingest_file
from tripflow.plans.origins import load_journey_origins
from tripflow.plans.refresh import refresh
from tripflow.plans.release import reprocess_rejects
from tripflow.plans.rollback import rollback_deliveries
from tripflow.serving.areas import get_area_average
from tripflow.serving.stats import get_region_week_stats
from tripflow.serving.status import get_latest_status, list_steps
from tripflow.session import build_session
from tripflow.sources.datasets import create_local_dataframe, stream_table
from tripflow.streaming import demand, layers
from tripflow.streaming.audit import publish_statuses, watch_steps
from tripflow.streaming.sinks import Sink
from tripflow.warehouse import Run, Step, Warehouse
from tripflow.warehouse.schemas import LOG_EVENTS, WEEKLY_STATS

_QUERY_PACKAGES = (
    "plans",
    "serving",
    "quality",
    "monitoring",
    "analytics",
    "network",
    "models",
)

# The jobs that follow a stream of bronze rows, and the option that names the table some need beside it.
_STREAMS = {
    "silver": (layers.merge_into_silver, None),
    "weekly-stats": (layers.maintain_weekly_stats, None),
    "region-dimension": (layers.maintain_region_dimension, "places"),
    "sliding-demand": (demand.maintain_sliding_demand, None),
    "area-counts": (demand.maintain_area_counts, "areas"),
    "provider-sessions": (demand.maintain_provider_sessions, None),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of a package's `queries` module that runs over a folder of tables, by name."""
    modules = [
        import_module(f"tripflow.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a step failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    return options.handler(build_session(), options) or 0


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create missing tables and show how many rows each holds."""
    _print_rows(_warehouse(spark, options).setup().row_counts())


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the landing folder and bring silver and gold up to date."""
    steps = refresh(
        _warehouse(spark, options),
        options.landing,
        options.archive,
        spark.read.parquet(options.places),
        binding=_build_binding(options),
        incremental=options.incremental,
        strict=options.strict,
        time_forms=options.time_forms,
    )
    if options.areas:
        steps.append(
            load_journey_origins(
                Run(_warehouse(spark, options)), time_forms=options.time_forms
            )
        )
    return _print_steps(steps)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load one file of any name into a feed's bronze table, and archive it."""
    run = Run(_warehouse(spark, options).setup())
    step = ingest_file(
        run,
        options.file,
        FEED_BY_NAME[options.feed],
        options.archive,
        _build_binding(options),
    )
    if step is None:
        raise SystemExit(f"no such file: {options.file}")
    return _print_steps([step])


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load files as a stream while they arrive."""
    sink = Sink(_warehouse(spark, options), options.interval)
    layers.start_landing_stream(
        options.landing, spark.read.parquet(options.places), sink, options.archive
    ).awaitTermination()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one table current from bronze rows that arrive as Parquet files."""
    job, needs = _STREAMS[options.job]
    inputs = [stream_table(spark, options.inbox, "bronze_trips")]
    if needs:
        if getattr(options, needs) is None:
            raise SystemExit(f"{options.job} needs --{needs}")
        inputs.append(spark.read.parquet(getattr(options, needs)))
    job(*inputs, Sink(_warehouse(spark, options), options.interval)).awaitTermination()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the run log, publishing statuses and alerts to the audit layer."""
    sink = Sink(_warehouse(spark, options), options.interval)
    events = sink.warehouse.table(LOG_EVENTS).read_stream()
    running = [publish_statuses(events, sink), watch_steps(events, sink)]
    # Waiting in turns lets the failure of either stream end the command.
    while running:
        running = [query for query in running if not query.awaitTermination(timeout=1)]


def _stats(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a region's average for one week, with its country and bounding box."""
    _print_rows(
        get_region_week_stats(
            _warehouse(spark, options), options.region, options.week, options.year
        )
    )


def _area(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the weekly average of the trips that start in one box of a region. It needs a refresh with --areas."""
    try:
        answer = get_area_average(
            _warehouse(spark, options), options.region, options.box
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error
    _print_rows(answer)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the status of a table's latest load."""
    status = get_latest_status(
        _warehouse(spark, options).read(LOG_EVENTS), options.table
    )
    for row in status.toLocalIterator():
        print(row.document)


def _log(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the first steps of the audit log."""
    _print_rows(list_steps(_warehouse(spark, options).read(LOG_EVENTS), options.count))


def _files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show what became of each delivered file."""
    _print_rows(
        get_file_outcomes(_warehouse(spark, options), options.landing, options.archive)
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take one delivery out of all layers."""
    delivery = create_local_dataframe(
        spark,
        [(options.feed, options.extracted_at)],
        "feed string, extracted_at timestamp_ntz",
    )
    changes = rollback_deliveries(
        Run(_warehouse(spark, options)), delivery, options.time_forms
    )
    _print_rows(changes.groupBy("action").count())


def _release(spark: SparkSession, options: argparse.Namespace) -> int:
    """Mend the quarantined rows, and add those that become usable to silver and gold."""
    warehouse = _warehouse(spark, options)
    return _print_steps(reprocess_rejects(Run(warehouse), warehouse.bronze()))


def _replay(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the archived files into bronze and silver."""
    return _print_steps(
        replay_archive(Run(_warehouse(spark, options).setup()), options.archive)
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set aside archived files that are past their retention."""
    files = expire_archive(
        spark, options.archive, options.expired, utc_now(), timedelta(days=options.days)
    )
    _print_records(map(asdict, files))


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge the small files of silver, the trip fact, the rejects and the log."""
    run = Run(_warehouse(spark, options))
    return _print_steps([compact(run, spec) for spec in APPENDED_TABLES])


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables, and write its result to a new folder."""
    discover_queries()[options.name](spark, options.data).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="PATH")
        if "warehouse" in folders:
            sub.add_argument(
                "--catalog-prefix",
                default="",
                help="put before the catalog's namespace names",
            )
        return sub

    command(_setup, "warehouse")

    refreshing = command(_refresh, "warehouse", "landing", "archive", "places")
    refreshing.add_argument(
        "--incremental", action="store_true", help="read only what is new to each step"
    )
    refreshing.add_argument(
        "--strict",
        action="store_true",
        help="fail a step that meets an unreadable value",
    )
    refreshing.add_argument(
        "--areas", action="store_true", help="also store what the area command needs"
    )
    ingesting = command(_ingest, "warehouse", "archive")
    ingesting.add_argument("feed", choices=FEED_BY_NAME)
    ingesting.add_argument("file")
    for sub in (refreshing, ingesting):
        sub.add_argument(
            "--by-name",
            action="store_true",
            help="bind fields by the header's names, not by position",
        )
        sub.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in quoted fields",
        )

    following = command(_follow, "warehouse", "landing", "places")
    following.add_argument(
        "--archive", metavar="PATH", help="without it, loaded files stay where they are"
    )
    streaming = command(_stream, "warehouse", "inbox")
    streaming.add_argument("job", choices=_STREAMS)
    streaming.add_argument("--places", metavar="PATH")
    streaming.add_argument("--areas", metavar="PATH")
    for sub in (following, streaming, command(_watch, "warehouse")):
        sub.add_argument(
            "--interval",
            help="such as '1 minute'; without it, take what has arrived and stop",
        )

    sub = command(_stats, "warehouse")
    sub.add_argument("region")
    sub.add_argument("week", type=int)
    sub.add_argument("year", type=int)
    sub = command(_area, "warehouse")
    sub.add_argument("region")
    sub.add_argument("--box", required=True, help="min_lat,min_lon,max_lat,max_lon")
    command(_status, "warehouse").add_argument("--table", default=WEEKLY_STATS.name)
    command(_log, "warehouse").add_argument("--count", type=int, default=5)
    command(_files, "warehouse", "landing", "archive")
    sub = command(_withdraw, "warehouse")
    sub.add_argument("feed", choices=FEED_BY_NAME)
    sub.add_argument("extracted_at", type=datetime.fromisoformat)
    for timed in (refreshing, sub):
        timed.add_argument(
            "--time-forms",
            nargs="+",
            choices=OPTIONAL_TIME_PATTERNS,
            default=[],
            help="further forms of time",
        )
    command(_release, "warehouse")
    command(_replay, "warehouse", "archive")
    command(_expire, "archive", "expired").add_argument(
        "--days", type=int, default=DEFAULT_RETENTION.days
    )
    command(_compact, "warehouse")
    sub = command(_query, "data", "output")
    sub.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser


def _build_binding(options: argparse.Namespace) -> Binding:
    return replace(
        BY_NAME if options.by_name else BY_POSITION, multi_line=options.multi_line
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.catalog_prefix)


def _print_steps(steps: Sequence[Step]) -> int:
    _print_records(map(asdict, steps))
    return int(any(step.status != SUCCESS for step in steps))


def _print_rows(rows: DataFrame) -> None:
    _print_records(row.asDict() for row in rows.toLocalIterator())


def _print_records(records: Iterable[dict]) -> None:
    for record in records:
        print(json.dumps(record, default=str, ensure_ascii=False))

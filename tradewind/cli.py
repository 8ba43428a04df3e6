"""Collect, load, maintain and analyse a feed of city weather observations."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradewind.deployment import Deployment
from tradewind.plans.end_to_end import run_feed_once
from tradewind.plans.extract.sweep import finish_sweep, run_sweep
from tradewind.plans.messages.backfill import backfill, quarantine
from tradewind.plans.messages.recovery import reload_rejects
from tradewind.plans.messages.republish import republish
from tradewind.plans.snapshot import write_snapshot
from tradewind.plans.tables.compaction import compact
from tradewind.plans.tables.loads import merge_messages
from tradewind.plans.tables.setup import (
    FIRST_ID,
    SEED_READINGS,
    check_destinations,
    require_tables,
    set_up,
)
from tradewind.plans.tables.supplied import append_supplied, apply_corrections
from tradewind.plans.tables.upkeep import archive, remove_repeats
from tradewind.registry import discover_queries
from tradewind.settings import Settings, SettingsError
from tradewind.sources.destinations import DestinationError
from tradewind.sources.tables import ForeignTableError
from tradewind.sources.topics import EARLIEST, LATEST
from tradewind.streaming import alerts, filters, summaries
from tradewind.streaming.loader import InvalidBatchError, load
from tradewind.streaming.monitor import CHECKPOINT_CLEANER, run_monitors

MONITORS = {
    "current_conditions": summaries.current_conditions,
    "hourly_country_weather": summaries.hourly_country_weather,
    "silent_cities": summaries.silent_cities,
    "sweep_sessions": summaries.sweep_sessions,
    "distinct_observations": filters.distinct_observations,
    "late_observations": filters.late_observations,
    "record_alerts": filters.record_alerts,
    "heat_alerts": alerts.heat_alerts,
    "rapid_cooling": alerts.rapid_cooling,
    "strong_wind_windows": alerts.strong_wind_windows,
}


def _create_session() -> SparkSession:
    """Tables must outlive the process, hence the metastore. A stream must not pile up its lineage cuts for ever."""
    builder = (
        SparkSession.builder.appName("tradewind")
        .enableHiveSupport()
        .config(CHECKPOINT_CLEANER, "true")
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _load_deployment(options: Namespace) -> Deployment:
    return Settings.read(options.settings).deployment(_create_session())


def _show_counts(rows: DataFrame, *keys: str) -> None:
    rows.groupBy(*keys).count().orderBy(*keys).show(100, truncate=False)


def _setup(options: Namespace) -> None:
    """Discard and recreate the regional tables, seed them and validate them."""
    set_up(_load_deployment(options), {} if options.no_seed else SEED_READINGS)


def _check(options: Namespace) -> None:
    """Show each table's size and probe row, and fail if a table or its row is missing."""
    feed = _load_deployment(options)
    destinations = {route.topic: route.destination for route in feed.routes}
    check_destinations(_create_session(), destinations, options.probe_id).show(
        len(destinations), truncate=False
    )
    require_tables(feed, dict.fromkeys(destinations, options.probe_id))


def _extract(options: Namespace) -> None:
    """Look up every regional city of the catalog and publish the answers, or finish an interrupted sweep."""
    settings = Settings.read(options.settings)
    job = (
        finish_sweep
        if options.unfinished
        else partial(run_sweep, sweep_id=options.sweep)
    )
    _show_counts(
        job(_load_deployment(options), settings.catalog(), settings.service()),
        "topic",
        "outcome",
    )


def _load(options: Namespace) -> None:
    """Stream each topic into its region's table."""
    load(
        _load_deployment(options),
        options.start,
        bounded=options.once,
        strict=options.strict,
    )


def _bootstrap(options: Namespace) -> None:
    """Run setup, extract and load one after another; discards the regional tables."""
    settings = Settings.read(options.settings)
    run_feed_once(_load_deployment(options), settings.catalog(), settings.service())


def _monitor(options: Namespace) -> None:
    """Keep the tables of the named monitors current from the topics."""
    feed = _load_deployment(options)
    run_monitors([MONITORS[name](feed) for name in options.names], bounded=options.once)


def _backfill(options: Namespace) -> None:
    """Reprocess all retained messages into the tables observations and quarantine."""
    feed = _load_deployment(options)
    for job in (backfill, quarantine):
        job(feed.workspace, feed.retained_messages(), feed.countries)


def _merge(options: Namespace) -> None:
    """Insert the retained observations that the regional tables lack."""
    feed = _load_deployment(options)
    merge_messages(feed, feed.retained_messages())


def _reload(options: Namespace) -> None:
    """Repair the rejected messages whose numbers were only mistyped, and load them."""
    reload_rejects(_load_deployment(options))


def _republish(options: Namespace) -> None:
    """Publish every stored row to its topic again."""
    feed = _load_deployment(options)
    republish(feed.topics, feed.stored_rows(), feed.countries)


def _supply(options: Namespace) -> None:
    """Append finished readings from Parquet files to the regional tables."""
    append_supplied(
        _load_deployment(options), _create_session().read.parquet(options.path)
    )


def _correct(options: Namespace) -> None:
    """Update stored readings from Parquet files, and insert those that are not stored."""
    _show_counts(
        apply_corrections(
            _load_deployment(options), _create_session().read.parquet(options.path)
        ),
        "topic",
        "action",
    )


def _dedupe(options: Namespace) -> None:
    """Keep only the last stored row of each city and time."""
    remove_repeats(_load_deployment(options))


def _archive(options: Namespace) -> None:
    """Move old rows to the table weather_archive."""
    archive(_load_deployment(options), options.before)


def _compact(options: Namespace) -> None:
    """Copy the regional tables into new ones of large files, and print the settings that switch to them."""
    for route in compact(_load_deployment(options), options.generation).routes:
        print(f'[routes."{route.topic}"]\ntable = "{route.file_table().name}"')


def _snapshot(options: Namespace) -> None:
    """Copy the feed into a new dataset folder that the queries can read."""
    settings = Settings.read(options.settings)
    write_snapshot(
        _load_deployment(options),
        options.folder,
        settings.catalog() if "catalog" in settings.sections else None,
    )


def _query(options: Namespace) -> None:
    """Run a query over a dataset folder, which it does not change."""
    rows = discover_queries()[options.name](_create_session(), options.folder)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()


def _queries(options: Namespace) -> None:
    """List the queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tradewind", description=__doc__)
    parser.add_argument(
        "--settings",
        default="feed.toml",
        help="the feed's TOML file (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable[[Namespace], None]) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    once = {"action": "store_true", "help": "stop after catching up with the topics"}
    add(_setup).add_argument(
        "--no-seed", action="store_true", help="leave the tables empty"
    )
    add(_check).add_argument(
        "--probe-id",
        type=int,
        default=FIRST_ID,
        help="the id that each table must hold",
    )
    sweep = add(_extract).add_mutually_exclusive_group()
    sweep.add_argument(
        "--sweep",
        type=int,
        help="the sweep's rising number; one that is done is not run again",
    )
    sweep.add_argument(
        "--unfinished",
        action="store_true",
        help="ask only what the last sweep left open",
    )
    loader = add(_load)
    loader.add_argument(
        "--start",
        choices=[LATEST, EARLIEST],
        default=LATEST,
        help="where the first run begins",
    )
    loader.add_argument(
        "--strict",
        action="store_true",
        help="stop at an invalid message instead of rejecting it",
    )
    loader.add_argument("--once", **once)
    add(_bootstrap)
    monitor = add(_monitor)
    monitor.add_argument(
        "names", nargs="+", choices=MONITORS, metavar="NAME", help=", ".join(MONITORS)
    )
    monitor.add_argument("--once", **once)
    for run in (_backfill, _merge, _reload, _republish):
        add(run)
    for run in (_supply, _correct):
        add(run).add_argument(
            "path", help="rows of entry_id, topic and the six columns of a reading"
        )
    add(_dedupe)
    add(_archive).add_argument(
        "before",
        type=datetime.fromisoformat,
        help="a UTC date or time, as in 2025-07-15",
    )
    add(_compact).add_argument(
        "generation", help="the ending of the new tables' names, as in v2"
    )
    add(_snapshot).add_argument("folder")
    query = add(_query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("folder")
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    add(_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Failures that the caller can put right end the process with a message instead of a trace."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        SettingsError,
        DestinationError,
        ForeignTableError,
        InvalidBatchError,
    ) as failure:
        sys.exit(f"tradewind: {failure}")

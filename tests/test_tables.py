"""Test that setup and maintenance jobs for the regional tables are safe to rerun, including after a crash."""

import re
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import input_file_name, lit, raise_error, to_date

from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    time_at,
    document,
    make_df,
    messages,
    get_executed_plan,
    to_sorted_rows,
    stages_run,
)
from tradewind.dataset import SCHEMAS
from tradewind.model import EAST_ASIA, SOUTHEAST_ASIA, stored_schema
from tradewind.operators.joins import ROWS_PER_SALT, Dimension
from tradewind.plans.messages.backfill import backfill
from tradewind.plans.tables.compaction import compact
from tradewind.plans.tables.setup import check_destinations, require_tables, set_up
from tradewind.plans.tables.supplied import append_supplied, apply_corrections
from tradewind.plans.tables.upkeep import archive, consolidate, remove_repeats
from tradewind.plans.weather.summary_table import DailySummary
from tradewind.sources.destinations import DestinationError, stream_load_id
from tradewind.sources.tables import ForeignTableError, Table
from tradewind.streaming.loader import create_tables


def stored(spark, *rows):
    """Build a DataFrame of stored readings from (id, city, day, temperature) tuples."""
    records = [
        (row_id, city, "Japan", time_at(days=day), value, 50.0, 1.0)
        for row_id, city, day, value in rows
    ]
    return make_df(spark, stored_schema(), records)


def supplied(spark, *rows):
    """Build a DataFrame of supplied East Asia readings from (entry id, city, day, temperature) tuples."""
    records = [
        (entry_id, EAST_ASIA, city, "Japan", time_at(days=day), value, 50.0, 1.0)
        for entry_id, city, day, value in rows
    ]
    return make_df(spark, SCHEMAS["supplied_readings"], records)


@pytest.fixture
def east(spark, deployment):
    """Create the East Asia table from three loads, with three rows for city "a" on day 0."""
    create_tables(deployment)
    table = deployment.routes[1].file_table()
    table.append_once(stored(spark, (1, "a", 0, 1.0)), "first")
    table.append_once(
        stored(spark, (2, "a", 0, 1.0), (5, "a", 0, None), (6, "b", 20, 2.0)), "second"
    )
    table.append_once(stored(spark, (9, "c", 20, 3.0)), "third")
    return table


@pytest.fixture
def long_names(spark, east, monkeypatch):
    """Append unique, incompressible city names starting at id 100, and set the broadcast limit to zero."""
    monkeypatch.setattr(Dimension.__init__, "__defaults__", (0, ROWS_PER_SALT))
    rng = Random(5)
    names = [rng.randbytes(50).hex() for _ in range(5000)]
    east.append_once(
        stored(
            spark, *[(row_id, name, 0, 1.0) for row_id, name in enumerate(names, 100)]
        ),
        "long",
    )
    return names


def files(table, condition="true"):
    return set(to_sorted_rows(table.read().filter(condition).select(input_file_name())))


def run_until_call(monkeypatch, method_name, job):
    """Run a job and simulate a crash when it calls the given `Table` method."""
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, method_name, Mock(side_effect=SimulatedCrash))
        job()


def test_setup_recreates_only_regional_tables_and_resets_ids(spark, deployment, east):
    unrelated_table = deployment.workspace.table("bystander", {"id": "bigint"})
    unrelated_table.append(spark.range(3))
    for _ in range(2):
        set_up(deployment)
        seed_df = deployment.stored_rows().select("topic", "id", "city_name")
        assert_rows_equal(
            seed_df, [(SOUTHEAST_ASIA, 1, "Hà Nội"), (EAST_ASIA, 1, "Beijing")]
        )
    assert unrelated_table.read().count() == 3


def test_validation_fails_without_table_or_probe_row(deployment):
    with pytest.raises(DestinationError, match="does not exist"):
        require_tables(deployment, {})
    set_up(deployment, seeds={})
    with pytest.raises(DestinationError, match="no row with id 1"):
        require_tables(deployment, {EAST_ASIA: 1})


@pytest.mark.parametrize(
    ("probe_id", "status", "city"), [(9, "ok", "c"), (3, "row_missing", None)]
)
def test_check_reports_status_without_creating_tables(
    spark, deployment, east, probe_id, status, city
):
    missing, populated = (route.destination for route in deployment.routes)
    missing.drop()
    report_df = check_destinations(
        spark, {"missing": missing, "filled": populated}, probe_id
    )
    expected = [("missing", "table_missing", None, None), ("filled", status, 5, city)]
    assert_rows_equal(
        report_df.select("destination", "status", "row_count", "city_name"), expected
    )
    assert not missing.exists()


def test_table_creation_fails_if_location_has_files(spark, workspace):
    spark.range(3).write.parquet(workspace.path("tables", "taken"))
    with pytest.raises(Exception, match="LOCATION_ALREADY_EXISTS"):
        workspace.table("taken", {"id": "bigint"})


def test_destructive_jobs_reject_externally_created_tables(spark, deployment):
    foreign_table = deployment.routes[1].file_table()
    df = stored(spark, (1, "a", 0, 1.0), (2, "a", 0, 1.0))
    foreign_df = df.withColumns({"load_id": lit("theirs"), "day": to_date("time")})
    foreign_df.write.partitionBy("day").saveAsTable(foreign_table.name)
    create_tables(deployment)
    for job in (
        set_up,
        remove_repeats,
        lambda target: archive(target, time_at(days=1)),
    ):
        with pytest.raises(ForeignTableError):
            job(deployment)
    assert_rows_equal(foreign_table.read().drop("load_id", "day"), df)


def test_append_supplied_continues_id_sequence_and_rejects_invalid_rows(
    spark, deployment, east
):
    append_supplied(
        deployment,
        supplied(
            spark, (30, "late", 1, 1.0), (20, None, 1, 1.0), (10, "early", 1, 1.0)
        ),
    )
    assert_rows_equal(
        east.read().filter("id > 9").select("id", "city_name"),
        [(10, "early"), (11, "late")],
    )
    rejects_df = spark.table(deployment.workspace.qualified("supplied_rejects"))
    assert_rows_equal(rejects_df.select("entry_id", "reason"), [(20, "missing_city")])


def test_corrections_rewrite_only_changed_partitions_and_are_idempotent(
    spark, deployment, east
):
    corrections_df = supplied(
        spark,
        (1, "a", 0, 7.0),
        (2, "a", 0, 8.0),
        (3, "new", 0, None),
        (4, None, 0, 1.0),
    )
    unaffected_files = files(east, "load_id = 'third'")
    report_df = apply_corrections(deployment, corrections_df).select(
        "id", "temperature", "action"
    )
    updated_rows = [(row_id, 8.0, "updated") for row_id in (1, 2, 5)]
    assert_rows_equal(
        report_df,
        [*updated_rows, (6, 2.0, "kept"), (9, 3.0, "kept"), (10, None, "inserted")],
    )
    first_run_files = files(east)
    apply_corrections(deployment, corrections_df)
    assert unaffected_files < first_run_files == files(east)
    assert spark.table(deployment.workspace.qualified("supplied_rejects")).count() == 1


def test_corrections_do_not_shuffle_unaffected_rows(spark, deployment, long_names):
    corrections_df = supplied(
        spark,
        (1, long_names[7], 0, 8.0),
        (2, long_names[8], 0, 1.0),
        (3, "new", 0, 2.0),
    )
    with stages_run(spark) as stages:
        report = to_sorted_rows(
            apply_corrections(deployment, corrections_df).select(
                "id", "temperature", "action"
            )
        )
    upserted_rows = [row for row in report if row[2] != "kept"]
    assert_rows_equal(
        upserted_rows,
        [(107, 8.0, "updated"), (108, 1.0, "updated"), (5100, 2.0, "inserted")],
    )
    assert len(report) == 5006
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, long_names)) / 4
    )


def test_deduplication_rerun_writes_nothing(deployment, east):
    report_df = remove_repeats(deployment).select("id", "copies", "conflicting")
    assert_rows_equal(report_df, [(5, 3, True), (6, 1, False), (9, 1, False)])
    first_run_files = files(east)
    remove_repeats(deployment)
    assert files(east) == first_run_files


def test_deduplication_does_not_shuffle_unique_rows(
    spark, deployment, east, long_names
):
    east.append_once(stored(spark, (9000, long_names[7], 0, 1.0)), "replay")
    with stages_run(spark) as stages:
        report = to_sorted_rows(
            remove_repeats(deployment).select("id", "copies", "conflicting")
        )
    assert_rows_equal(
        [row for row in report if row[1] > 1], [(5, 3, True), (9000, 2, False)]
    )
    assert len(report) == east.read().count() == 5003
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, long_names)) / 4
    )


@pytest.mark.parametrize("stop", ["rewrite", "drop_partitions"])
def test_archive_retry_after_crash_does_not_lose_or_duplicate_rows(
    deployment, east, monkeypatch, stop
):
    run_until_call(monkeypatch, stop, lambda: archive(deployment, time_at(days=20)))
    archive_table = archive(deployment, time_at(days=20))
    assert_rows_equal(archive_table.read().select("id"), [(1,), (2,), (5,)])
    assert_rows_equal(east.read().select("id"), [(6,), (9,)])


def test_compaction_preserves_rows_id_sequence_and_replay_detection(
    spark, deployment, east
):
    for batch_id in (9, 10):
        east.append_once(
            stored(spark, (10 + batch_id, "s", 1, 1.0)), stream_load_id("a-1", batch_id)
        )
    old_files = files(east)
    compacted = compact(deployment, "v2")
    compacted.routes[1].destination.append(
        stored(spark, (0, "s", 1, 1.0)), stream_load_id("a-1", 10)
    )
    assert (len(old_files), len(files(compacted.routes[1].file_table()))) == (6, 3)
    assert_rows_equal(compacted.stored_rows(), deployment.stored_rows())
    assert (
        compacted.routes[1].destination.last_given_id() == 20
        and files(east) == old_files
    )
    with pytest.raises(DestinationError, match="exists already"):
        compact(deployment, "v2")


def test_correction_after_compaction_rewrites_only_affected_partition(
    spark, deployment, east
):
    compacted = compact(deployment, "v2")
    table = compacted.routes[1].file_table()
    affected_files = files(table, "day = '2025-07-01'")
    unaffected_files = files(table, "day != '2025-07-01'")
    apply_corrections(compacted, supplied(spark, (1, "a", 0, 7.0)))
    assert unaffected_files < files(table) and not affected_files & files(table)


def test_read_days_prunes_partitions(deployment, east):
    df = deployment.routes[1].destination.read_days([time_at(days=20).date()])
    assert_rows_equal(df.select("id"), [(6,), (9,)])
    assert re.search(r"PartitionFilters: \[[^]]*day", get_executed_plan(df))


def test_retry_of_partial_load_appends_only_missing_rows(spark, deployment, east):
    rows = [(0, "same", 2, None), (0, "same", 2, None), (0, "later", 3, float("nan"))]
    for batch in (rows[:1], rows, rows):
        deployment.routes[1].destination.append(
            stored(spark, *batch), stream_load_id("s", 0)
        )
    assert_rows_equal(
        east.read().filter("id > 9").select("city_name"),
        [("same",), ("same",), ("later",)],
    )


def test_failed_overwrite_preserves_existing_rows(east):
    with pytest.raises(Exception, match="unwritable"):
        east.overwrite(east.read().withColumn("id", raise_error("unwritable")))
    assert east.read().count() == 5


def test_consolidate_rerun_overwrites_table(deployment, east):
    consolidate(deployment.workspace, deployment.stored_rows())
    result_df = consolidate(
        deployment.workspace, deployment.stored_rows().filter("id > 5")
    )
    assert_rows_equal(result_df.select("id", "source_id"), [(1, 6), (2, 9)])


def test_backfill_overwrites_only_days_in_input(spark, workspace):
    def make_messages(day, *names):
        return messages(
            spark,
            map(document, names),
            first_offset=10 * day,
            sent_at=time_at(days=day),
        )

    backfill(
        workspace,
        make_messages(0, "kept")
        .union(make_messages(1, "old"))
        .union(make_messages(2, "now invalid")),
    )
    result_df = backfill(
        workspace, make_messages(1, "new", "new").union(make_messages(2, None))
    )
    assert_rows_equal(result_df.select("city_name"), [("kept",), ("new",), ("new",)])


def test_summary_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, workspace
):
    summary = DailySummary(
        workspace,
        [stored(spark, (1, "a", 0, 10.0), (2, "a", 1, 20.0), (3, "a", 2, 30.0))],
    )
    summary.rebuild()
    unaffected_files = files(summary.summary, "day = '2025-07-01'")
    summary.weather_tables = (
        None  # Incremental updates must not read the source tables.
    )
    batch_df = supplied(spark, (1, "a", 1.5, 22.0), (2, "a", 2, 999.0))
    for _ in range(2):
        summary.apply(batch_df)
    assert_rows_equal(
        summary.read().select("readings", "mean_temperature"), [(1, 10.0), (2, 21.0)]
    )
    assert unaffected_files < files(summary.summary)

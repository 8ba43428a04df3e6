"""Tests that each monitor's table is correct after every batch, despite out-of-order data, restarts and crashes."""

from datetime import date
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import input_file_name

from tests.odd_feed import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    time_at,
    with_crash_after_write,
    document,
    make_df,
    messages,
    to_sorted_rows,
    count_scanned_rows,
    run_concurrently,
    run_sql,
    write_dataset,
)
from tradewind.cli import MONITORS
from tradewind.dataset import Dataset
from tradewind.deployment import Deployment
from tradewind.model import MESSAGE_SCHEMA
from tradewind.registry import expected_sql
from tradewind.settings import SettingsError
from tradewind.sources.tables import Table
from tradewind.streaming import alerts, filters, history, summaries
from tradewind.streaming.history import History
from tradewind.streaming.monitor import run_monitors
from tradewind.streaming.runner import run_streams

NUM_BATCHES = 3
CITY_DAYS_SCHEMA = {"country": "string", "city_name": "string", "day": "date"}


@pytest.fixture(scope="module")
def lots(spark, tmp_path_factory):
    """Split the edge-case messages into random batches, each paired with a dataset of all messages delivered so far."""
    tables = make_edge_case_tables()
    shuffled = Random(5).sample(tables["topic_messages"], len(tables["topic_messages"]))
    delivered, batches = [], []
    for batch_index in range(NUM_BATCHES):
        delivered += shuffled[batch_index::NUM_BATCHES]
        folder = write_dataset(
            tmp_path_factory.mktemp("delivered"), tables | {"topic_messages": delivered}
        )
        batches.append((shuffled[batch_index::NUM_BATCHES], folder))
    return batches


@pytest.fixture(scope="module")
def tables_after_each_lot(request, spark, datasets, lots):
    def collect_snapshots(name):
        dataset = Dataset(spark, datasets["odd"])
        snapshots = []
        deployment = Deployment.trial(dataset, empty_topics=True)
        monitor_args = [dataset.stored_rows()] if name == "record_alerts" else []
        for batch_index, (rows, _) in enumerate(lots):
            deployment.topics.replay(make_df(spark, MESSAGE_SCHEMA, rows))
            monitor = MONITORS[name](deployment, *monitor_args)
            if batch_index == 1:
                with pytest.raises(SimulatedCrash):
                    run_streams([with_crash_after_write(monitor.stream)])
            snapshots.append(monitor.catch_up().toArrow())
        return snapshots

    return run_concurrently(request, collect_snapshots, "name")


@pytest.mark.parametrize("name", MONITORS)
def test_table_matches_batch_query_after_each_micro_batch(
    tables_after_each_lot, lots, name
):
    for table, (_, folder) in zip(
        tables_after_each_lot[name,].result(), lots, strict=True
    ):
        assert_rows_equal(table, run_sql(expected_sql(f"stream_{name}"), folder))


def write_message_file(deployment, temperature_by_hour):
    """Write one message per entry in a mapping of hours since the start time to observed temperature."""
    values = [
        document(time=time_at(hours=hour), celsius=celsius)
        for hour, celsius in temperature_by_hour.items()
    ]
    deployment.topics.replay(messages(deployment.workspace.spark, values))


def test_late_readings_close_split_and_merge_heat_alerts(deployment):
    def ingest_and_get_alerts(temperature_by_hour):
        write_message_file(deployment, temperature_by_hour)
        return (
            alerts.heat_alerts(deployment)
            .catch_up()
            .select("opened_at", "closed_at", "peak_temperature")
        )

    assert_rows_equal(
        ingest_and_get_alerts({0: 35, 10: 33, 100: 37}), [(time_at(), None, 37.0)]
    )
    split_alerts = [
        (time_at(), time_at(hours=50), 35.0),
        (time_at(hours=100), time_at(hours=200), 37.0),
    ]
    assert_rows_equal(ingest_and_get_alerts({50: 31, 200: 20}), split_alerts)
    assert_rows_equal(ingest_and_get_alerts({70: 20}), split_alerts)
    assert_rows_equal(
        ingest_and_get_alerts({50: 32, 70: 34}), [(time_at(), time_at(hours=200), 37.0)]
    )


def test_late_readings_add_and_retract_rapid_cooling_alert(deployment):
    def ingest_and_get_alerts(temperature_by_hour):
        write_message_file(deployment, temperature_by_hour)
        return (
            alerts.rapid_cooling(deployment)
            .catch_up()
            .select("time", "temperature", "earlier_high")
        )

    assert_rows_equal(ingest_and_get_alerts({25: 20.1}), [])
    assert_rows_equal(
        ingest_and_get_alerts({21: 28.1}), [(time_at(hours=25), 20.1, 28.1)]
    )
    assert_rows_equal(ingest_and_get_alerts({25: 20.11}), [])


def test_late_message_merges_two_sessions(spark, deployment):
    def ingest_and_get_sessions(*minutes):
        for minute in minutes:
            deployment.topics.replay(
                messages(spark, [b"foo"], sent_at=time_at(minutes=minute))
            )
        return (
            summaries.sweep_sessions(deployment)
            .catch_up()
            .select("started_at", "messages")
        )

    assert_rows_equal(
        ingest_and_get_sessions(0, 60), [(time_at(), 1), (time_at(minutes=60), 1)]
    )
    assert_rows_equal(ingest_and_get_sessions(30), [(time_at(), 3)])


def test_every_observation_is_routed_to_timely_or_late_table(spark, deployment):
    write_message_file(deployment, {-2: 1, -1: 2, 0: 3, 1: 4})
    late_or_early_df = filters.late_observations(deployment).catch_up()
    timely_df = spark.table(deployment.workspace.qualified("timely_observations"))
    assert_rows_equal(
        late_or_early_df.select("time", "kind"),
        [(time_at(hours=-2), "late"), (time_at(hours=1), "ahead")],
    )
    assert_rows_equal(timely_df.select("time"), [(time_at(hours=-1),), (time_at(),)])


def test_history_lookup_prunes_scan_for_small_batch(spark, workspace, monkeypatch):
    store = History(workspace, "history", {**CITY_DAYS_SCHEMA, "id": "bigint"})
    columns = [
        "'Japan' AS country",
        "string(id % 5000) AS city_name",
        "DATE '2025-07-01' + int(id / 50000) AS day",
    ]
    store.add(spark.range(200_000).selectExpr("id", *columns))

    keys_df = make_df(
        spark,
        CITY_DAYS_SCHEMA,
        [("Japan", "7", date(1970, 1, 1)), ("Japan", "8", date(2025, 7, 4))],
    )
    assert (
        store.on_days(keys_df).filter("city_name = '8'").count() == 10
        and count_scanned_rows(store.on_days(keys_df)) < 2500
    )
    assert (
        store.from_days(keys_df).filter("city_name = '7'").count() == 40
        and count_scanned_rows(store.from_days(keys_df)) < 10_000
    )
    monkeypatch.setattr(history, "MOST_NAMED_CITIES", 1)
    assert (
        store.from_days(keys_df).filter("city_name = '7'").count() == 40
        and count_scanned_rows(store.from_days(keys_df)) < 60_000
    )


def test_history_compacts_files_and_recovers_from_crash_during_compaction(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(history, "BATCHES_PER_MERGE", 2)
    store = History(workspace, "history", CITY_DAYS_SCHEMA)
    rows = [("Japan", name, date(2025, 7, 1)) for name in "abcde"]
    for batch_number, row in enumerate(rows, 1):
        if batch_number == 2:
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                patch.setattr(
                    Table, "drop_partitions", Mock(side_effect=SimulatedCrash)
                )
                store.add(make_df(spark, CITY_DAYS_SCHEMA, [row]))
        store.add(make_df(spark, CITY_DAYS_SCHEMA, [row]).subtract(store.read()))
        assert_rows_equal(store.read(), rows[:batch_number])
    assert len(to_sorted_rows(store.read().select(input_file_name()).distinct())) == 2


@pytest.mark.parametrize("name", ["current_conditions", "silent_cities"])
def test_batch_writes_only_changed_cities(spark, deployment, name):
    for city_ids in (range(50), [7]):
        deployment.topics.replay(
            messages(spark, [document(f"city {city_id}") for city_id in city_ids])
        )
        MONITORS[name](deployment).catch_up()
    assert spark.table(deployment.workspace.qualified(f"{name}_changes")).count() == 51


def test_unbounded_monitor_requires_checkpoint_cleanup(deployment):
    with pytest.raises(SettingsError, match="cleanCheckpoints"):
        run_monitors([alerts.heat_alerts(deployment)], bounded=False)

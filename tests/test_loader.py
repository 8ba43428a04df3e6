"""Tests for the streaming loader: routing, restarts, crash recovery, starting offsets and strict mode."""

from dataclasses import dataclass, field, replace
from unittest.mock import Mock

import pytest

from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    with_crash_after_write,
    document,
    make_df,
    messages,
    to_sorted_rows,
)
from tradewind.model import EAST_ASIA, SOUTHEAST_ASIA
from tradewind.operators.offsets import NEXT_OFFSET_SCHEMA
from tradewind.sources.tables import Table
from tradewind.sources.topics import EARLIEST, LATEST
from tradewind.streaming.loader import (
    InvalidBatchError,
    create_tables,
    load,
    build_route_stream,
)
from tradewind.streaming.runner import run_streams
from tradewind.workspace import Workspace


def write_message_file(deployment, city_names, topic=SOUTHEAST_ASIA, first_offset=0):
    """Write one file with a message per city name; None produces an invalid message."""
    values = [document(name) for name in city_names]
    deployment.topics.replay(
        messages(deployment.workspace.spark, values, topic, first_offset).coalesce(1)
    )


def get_stored_city_names(deployment):
    return sorted(
        name for (name,) in deployment.stored_rows().select("city_name").collect()
    )


def test_topic_determines_table_and_precision_and_duplicates_are_kept(
    spark, deployment
):
    values = [document("Alpha", "JP", celsius=30.1)] * 2
    for topic in (SOUTHEAST_ASIA, EAST_ASIA, "East_Asia"):
        deployment.topics.replay(messages(spark, values, topic))
    load(deployment, EARLIEST, bounded=True)
    temperature_by_topic = {SOUTHEAST_ASIA: 30.100000381469727, EAST_ASIA: 30.1}
    expected = [
        (topic, row_id, "Japan", value)
        for topic, value in temperature_by_topic.items()
        for row_id in (1, 2)
    ]
    assert to_sorted_rows(
        deployment.stored_rows().select("topic", "id", "country", "temperature")
    ) == to_sorted_rows(expected)


def test_restart_loads_only_new_messages_and_continues_id_sequence(deployment):
    write_message_file(deployment, ["a", None, "b"])
    load(deployment, EARLIEST, bounded=True)
    load(deployment, EARLIEST, bounded=True)
    assert get_stored_city_names(deployment) == ["a", "b"]
    write_message_file(deployment, ["c"], first_offset=3)
    load(deployment, EARLIEST, bounded=True)
    assert_rows_equal(
        deployment.stored_rows().select("id", "city_name"),
        [(1, "a"), (2, "b"), (3, "c")],
    )
    rejected_df = deployment.rejected_messages().select("msg_offset", "reason", "value")
    assert_rows_equal(rejected_df, [(1, "missing_city", document(None))])


@pytest.mark.parametrize("failing_batch", [0, 1])
def test_batch_replay_after_crash_is_idempotent(deployment, failing_batch):
    deployment = replace(
        deployment, topics=replace(deployment.topics, files_per_batch=1)
    )
    for index, name in enumerate("abc"):
        write_message_file(deployment, [name, None], first_offset=2 * index)
    create_tables(deployment)
    with pytest.raises(SimulatedCrash):
        run_streams(
            [
                with_crash_after_write(
                    build_route_stream(deployment, deployment.routes[0], EARLIEST),
                    failing_batch,
                )
            ]
        )
    assert len(get_stored_city_names(deployment)) == failing_batch + 1

    load(deployment, EARLIEST, bounded=True)
    assert get_stored_city_names(deployment) == ["a", "b", "c"]
    assert deployment.stored_rows().select("id").distinct().count() == 3
    assert_rows_equal(
        deployment.rejected_messages().select("msg_offset"), [(1,), (3,), (5,)]
    )


def test_new_checkpoint_does_not_overwrite_earlier_loads(spark, deployment):
    write_message_file(deployment, ["a"])
    load(deployment, EARLIEST, bounded=True)
    load(
        replace(deployment, workspace=Workspace.scratch(spark)), EARLIEST, bounded=True
    )
    assert get_stored_city_names(deployment) == ["a", "a"]


def test_first_start_skips_backlog_and_restart_resumes_from_checkpoint(deployment):
    write_message_file(deployment, ["backlog"])
    load(deployment, bounded=True)
    write_message_file(deployment, ["meanwhile"], first_offset=1)
    write_message_file(deployment, ["new topic"], EAST_ASIA)
    load(deployment, bounded=True)
    assert get_stored_city_names(deployment) == ["meanwhile", "new topic"]


def test_explicit_start_skips_expired_offsets(spark, deployment):
    write_message_file(deployment, ["read", "unread"], first_offset=10)
    write_message_file(deployment, ["retained"], EAST_ASIA, first_offset=500)
    start_offsets_df = make_df(
        spark, NEXT_OFFSET_SCHEMA, [(SOUTHEAST_ASIA, 0, 11), (EAST_ASIA, 0, 3)]
    )
    for _ in range(2):
        load(deployment, start_offsets_df, bounded=True)
    assert get_stored_city_names(deployment) == ["retained", "unread"]


def test_invalid_start_position_raises(deployment):
    with pytest.raises(ValueError, match="yesterday"):
        load(deployment, "yesterday", bounded=True)


@dataclass
class RecordingDestination:
    loads: list = field(default_factory=list)

    def create(self):
        pass

    def append(self, readings, load_id):
        self.loads.append(readings.count())


def test_skips_destination_when_batch_has_no_valid_rows(deployment):
    southeast, east = (
        replace(route, destination=RecordingDestination())
        for route in deployment.routes
    )
    write_message_file(deployment, [None])
    write_message_file(deployment, ["a", "b"], EAST_ASIA)
    load(replace(deployment, routes=[southeast, east]), EARLIEST, bounded=True)
    assert (southeast.destination.loads, east.destination.loads) == ([], [2])


def test_strict_load_blocks_both_tables_at_invalid_batch_on_every_retry(deployment):
    write_message_file(deployment, ["clean"])
    load(deployment, EARLIEST, bounded=True, strict=True)
    write_message_file(deployment, ["beside"], first_offset=1)
    write_message_file(deployment, ["before", None], EAST_ASIA)
    for _ in range(2):
        with pytest.raises(InvalidBatchError):
            load(deployment, EARLIEST, bounded=True, strict=True)
    assert get_stored_city_names(deployment) == ["clean"]
    assert deployment.rejected_messages().isEmpty()


@pytest.mark.parametrize(("start", "backlog"), [(EARLIEST, ["_old"]), (LATEST, [])])
def test_switching_between_strict_and_normal_loads_stores_each_message_once(
    deployment, start, backlog
):
    write_message_file(deployment, ["_old"], EAST_ASIA)
    load(deployment, start, bounded=True, strict=True)
    write_message_file(deployment, ["a"])
    load(deployment, start, bounded=True, strict=True)
    write_message_file(deployment, ["b", None], first_offset=1)
    with pytest.raises(InvalidBatchError):
        load(deployment, start, bounded=True, strict=True)
    for offset, (name, strict) in enumerate(
        {"c": False, "d": True, "e": False}.items(), 3
    ):
        write_message_file(deployment, [name], first_offset=offset)
        load(deployment, start, bounded=True, strict=strict)
    assert get_stored_city_names(deployment) == [*backlog, *"abcde"]
    assert_rows_equal(deployment.rejected_messages().select("msg_offset"), [(2,)])


def test_strict_load_completes_interrupted_normal_load(deployment, monkeypatch):
    write_message_file(deployment, ["a", None, "a"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "append_once", Mock(side_effect=SimulatedCrash))
        load(deployment, EARLIEST, bounded=True)
    assert (
        get_stored_city_names(deployment) == ["a", "a"]
        and deployment.rejected_messages().isEmpty()
    )
    for strict in (True, False):
        load(deployment, EARLIEST, bounded=True, strict=strict)
        assert (
            get_stored_city_names(deployment) == ["a", "a"]
            and deployment.rejected_messages().count() == 1
        )


def test_each_stream_has_its_own_name_and_trigger_interval(deployment):
    trigger_intervals_ms = {}

    def record_intervals(queries):
        for query in queries:
            trigger_intervals_ms[query.name.split(".")[1]] = (
                query._jsq.streamingQuery().trigger().intervalMs()
            )
        return True

    run_streams(
        [
            build_route_stream(deployment, route, EARLIEST)
            for route in deployment.routes
        ],
        bounded=False,
        until=record_intervals,
    )
    assert trigger_intervals_ms == {
        "load_southeast_asia": 10_000,
        "load_east_asia": 30_000,
    }


def test_stream_failure_stops_all_streams(spark, deployment):
    write_message_file(deployment, ["a"])
    create_tables(deployment)
    failing, healthy = (
        build_route_stream(deployment, route, EARLIEST) for route in deployment.routes
    )
    with pytest.raises(SimulatedCrash):
        run_streams([healthy, with_crash_after_write(failing)], bounded=False)
    assert not spark.streams.active


def test_stopping_one_stream_stops_all_streams(spark, deployment):
    streams = [
        build_route_stream(deployment, route, EARLIEST) for route in deployment.routes
    ]
    run_streams(streams, bounded=False, until=lambda queries: queries[0].stop())
    assert not spark.streams.active

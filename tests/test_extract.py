"""Tests for the catalog, HTTP client, sweep and topics. Responses and the access key are fake; no socket is opened."""

import json
import time
from dataclasses import replace
from datetime import UTC
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows_equal, time_at, make_df, to_sorted_rows
from tradewind.model import EAST_ASIA, SOUTHEAST_ASIA, TOPICS
from tradewind.operators.offsets import NEXT_OFFSET_SCHEMA, find_offset_gaps
from tradewind.plans.extract.drill import resume_interrupted_sweep
from tradewind.runtime import pickle_module_by_value
from tradewind.sources.http_client import HttpClient
from tradewind.sources.topics import (
    LATEST,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)

pickle_module_by_value(__name__)

ACCESS_KEY = "made-up-key"


class FakeSession:
    """Fake HTTP session that returns canned responses by city name and logs each call to a file."""

    def __init__(self, calls_path):
        self.calls_path = calls_path

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        pass

    def get(self, url, params, timeout):
        start_time = time.time()
        time.sleep(0.02)
        with open(self.calls_path, "a") as call_log:
            call_log.write(
                json.dumps(
                    {
                        **params,
                        "timeout": timeout,
                        "from": start_time,
                        "to": time.time(),
                    }
                )
                + "\n"
            )
        city_name = params["q"].rpartition(",")[0]
        if city_name == "Slow":
            raise TimeoutError(f"{url}?appid={params['appid']}")
        responses = {
            "Limited": (429, "{}"),
            "Unknown": (404, "{}"),
            "Html": (200, "<html>"),
        }
        status, body = responses.get(
            city_name, (200, json.dumps({"name": city_name}, ensure_ascii=False))
        )
        return SimpleNamespace(status_code=status, content=body.encode())


@pytest.fixture
def client(tmp_path):
    session_factory = partial(FakeSession, tmp_path / "calls")
    return HttpClient(
        "https://weather.example.invalid",
        ACCESS_KEY,
        pause_seconds=0,
        open_session=session_factory,
    )


@pytest.fixture
def calls(tmp_path):
    return lambda: [
        json.loads(line) for line in (tmp_path / "calls").read_text().splitlines()
    ]


def test_connection_backs_off_after_429_without_retrying(tmp_path, calls, monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    client = HttpClient(
        "https://example.invalid",
        ACCESS_KEY,
        open_session=partial(FakeSession, tmp_path / "calls"),
    )
    request_batch = pa.record_batch(
        {"q": ["Limited,JP", "Fine,JP"], "lang": ["en", "en"]}
    )
    (responses,) = client.answer_batches(iter([request_batch]), connections=1)
    assert responses["status"].to_pylist() == [429, 200] and len(calls()) == 2
    assert [seconds for seconds in sleep_durations if seconds > 1] == [10]


def test_real_session_url_encodes_lookup_key_and_omits_error_message(monkeypatch):
    requests = pytest.importorskip("requests")
    requested_urls = []

    def raise_timeout(adapter, request, **kwargs):
        requested_urls.append(request.url)
        raise requests.ReadTimeout(request.url)

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", raise_timeout)
    request_batch = pa.record_batch({"q": ["Huế & co,VN"], "lang": ["en"]})
    (responses,) = HttpClient("https://example.invalid/now", ACCESS_KEY).answer_batches(
        iter([request_batch]), connections=1
    )
    assert requested_urls == [
        f"https://example.invalid/now?q=Hu%E1%BA%BF+%26+co%2CVN&appid={ACCESS_KEY}&lang=en"
    ]
    assert_rows_equal(
        pa.table(responses).select(["status", "body", "error"]),
        [(None, None, "ReadTimeout")],
    )


def test_publish_appends_contiguous_offsets_per_partition(spark, deployment):
    topic = when(col("id") % 3 == 0, EAST_ASIA).otherwise(SOUTHEAST_ASIA)
    for num_partitions in (4, 2):
        df = spark.range(100, numPartitions=num_partitions).withColumn("topic", topic)
        deployment.topics.publish(
            df.selectExpr("topic", "string(id) AS value", "'test' AS origin")
        )
    messages_df = deployment.retained_messages()
    assert (
        len(
            set(
                to_sorted_rows(
                    messages_df.select("topic", "partition_no", "msg_offset")
                )
            )
        )
        == messages_df.count()
        == 200
    )
    assert find_offset_gaps(messages_df).isEmpty()


def test_failed_publish_raises_and_writes_no_messages(spark, deployment):
    value_expr = "if(id = 7, raise_error('unsendable'), string(id)) AS value"
    with pytest.raises(Exception, match="unsendable"):
        deployment.topics.publish(
            spark.range(8).selectExpr(
                f"'{EAST_ASIA}' AS topic", value_expr, "'test' AS origin"
            )
        )
    assert deployment.retained_messages().isEmpty()


def test_kafka_reader_and_writer_options(spark):
    kafka = KafkaTopics(
        spark, "broker:9092", messages_per_batch=1000, partitions={EAST_ASIA: 2}
    )
    assert kafka.reader_options(TOPICS, LATEST) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "southeast_asia,east_asia",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert kafka.writer_options()["kafka.acks"] == "1"
    next_offsets_df = make_df(
        spark, NEXT_OFFSET_SCHEMA, [(EAST_ASIA, 1, 77), (SOUTHEAST_ASIA, 0, 5)]
    )
    starting_offsets = kafka.reader_options([EAST_ASIA], next_offsets_df)[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {EAST_ASIA: {"0": -2, "1": 77}}
    with pytest.raises(ValueError, match="partition count of southeast_asia"):
        kafka.reader_options(TOPICS, next_offsets_df)


def test_kafka_initial_offsets_are_read_from_checkpoint(spark, tmp_path):
    kafka = KafkaTopics(spark, "broker:9092")
    assert kafka.beginning(str(tmp_path)) is None
    (tmp_path / "sources/0").mkdir(parents=True)
    (tmp_path / "sources/0/0").write_bytes(b'\x00v1\n{"east_asia":{"1":77,"0":5}}')
    assert kafka.beginning(str(tmp_path)) == {EAST_ASIA: {0: 5, 1: 77}}


def test_kafka_records_are_unkeyed_with_utc_timestamps(spark):
    records_df = to_kafka_records(
        make_df(
            spark, "topic string, value string, origin string", [("t", "é", "a,VN")]
        )
    )
    assert_rows_equal(
        records_df, [("t", "é".encode(), [{"key": "origin", "value": b"a,VN"}])]
    )
    broker_metadata = {
        "partition": lit(3),
        "offset": lit(9),
        "timestamp": lit(time_at().replace(tzinfo=UTC)),
    }
    assert_rows_equal(
        from_kafka_records(records_df.withColumns(broker_metadata)),
        [("t", 3, 9, time_at(), "é".encode())],
    )

"""Tests for physical plan properties that determine how the jobs perform at scale."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_executed_plan
from tradewind.registry import discover_queries
from tradewind.runtime import materialise, get_shared_dir

SERIES_REPORTS = ["hourly_resample", "rolling_city_temperature", "temperature_spikes"]


@pytest.fixture
def plan(spark, datasets, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_executed_plan(
        discover_queries()[name](spark, datasets["odd"])
    )


def test_json_is_parsed_once_and_topic_filter_is_pushed_down(plan):
    plan_text = plan("weather_etl")
    assert plan_text.count("from_json") == 1
    assert (
        "PushedFilters: [In(topic" in plan_text
        and "ReadSchema: struct<topic:string,value:binary>" in plan_text
    )


@pytest.mark.parametrize("name", ["response_filter", "sweep_outcome_report"])
def test_responses_are_parsed_once(plan, name):
    assert plan(name).count("from_json") == 1


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("heat_spells", "humidity"),
        ("offset_gaps", "value"),
        ("reporting_gaps", "temperature"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unused):
    read_schemas = re.findall("ReadSchema: (.*)", plan(name))
    assert read_schemas and not any(unused in schema for schema in read_schemas)


def test_schema_drift_aggregates_before_python_udf(plan):
    assert re.search(
        r"ArrowEvalPython.*\n.*HashAggregate", plan("document_schema_drift")
    )


def test_point_lookup_pushes_down_id_filter(plan):
    assert plan("point_lookup").count("EqualTo(id,1)") == 2


@pytest.mark.parametrize("name", SERIES_REPORTS)
def test_windows_are_partitioned_by_day_or_time_slice(plan, name):
    window_specs = re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", plan(name))
    assert window_specs and all(re.search("day#|slice#", spec) for spec in window_specs)


def test_top_ten_limit_is_applied_before_shuffle(plan):
    assert re.search("WindowGroupLimit .* 10, Partial", plan("hottest_cities"))


def test_materialise_checkpoints_to_shared_dir(spark):
    rdd = materialise(spark.range(5))._jdf.queryExecution().logical().rdd()
    assert rdd.getCheckpointFile().get().startswith(get_shared_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

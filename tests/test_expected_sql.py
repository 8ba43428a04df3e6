"""Compare queries that have reference SQL with DuckDB's results on sample, edge-case and empty datasets."""

import pytest

from tests.support import assert_rows_equal, to_sorted_rows, run_concurrently, run_sql
from tradewind.registry import discover_queries, expected_sql

QUERIES = discover_queries()
DATASETS = ["sample", "odd", "empty"]

# Loads whose generated ids depend on partitioning, mapped to the reference SQL for their other columns.
QUERIES_WITH_GENERATED_IDS = {
    "load_weather_stream": "loaded_readings",
    "resume_load_from_offsets": "resumed_readings",
}
QUERIES_WITH_SQL = [name for name in QUERIES if expected_sql(name)]
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name not in [*QUERIES_WITH_SQL, *QUERIES_WITH_GENERATED_IDS]
]


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    def run_query(name, dataset):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    return run_concurrently(request, run_query, "name", "dataset")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES_WITH_GENERATED_IDS)
def test_load_matches_reference_sql_and_generates_unique_ids(
    results, datasets, name, dataset
):
    loaded_table = results[name, dataset].result()
    assert_rows_equal(
        loaded_table.drop_columns("id"),
        run_sql(expected_sql(QUERIES_WITH_GENERATED_IDS[name]), datasets[dataset]),
    )
    keys = to_sorted_rows(loaded_table.select(["topic", "id"]))
    assert len(set(keys)) == len(keys) and all(row_id > 0 for _, row_id in keys)


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize("name", ["resume_load_from_offsets"])
def test_new_ids_exceed_max_stored_id(results, datasets, name, dataset):
    stored_table = run_sql(expected_sql("stored_rows"), datasets[dataset])
    max_id_by_topic = dict(
        to_sorted_rows(stored_table.group_by("topic").aggregate([("id", "max")]))
    )
    assert all(
        row["id"] > max_id_by_topic[row["topic"]]
        for row in results[name, dataset].result().to_pylist()
    )


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_empty_tables(results, name, dataset):
    seed_row_count = 2 if name == "catalog_to_tables" else 0
    assert results[name, dataset].result().num_rows == seed_row_count

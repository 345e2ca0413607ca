"""Check that each query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from inspect import signature

import pytest

from dewline.queries import tables, tables_sql
from dewline.queries.catalog import all_queries
from dewline.queries.common_sql import SQL_NOW
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import at
from tests.odd_tables import write_tables

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
TIMESTAMPED_QUERIES = {
    name for name, query in QUERIES.items() if "now" in signature(query).parameters
}
# Tested separately: for error bounds, for accuracy, or against SQL with the file count columns excluded.
QUERIES_WITHOUT_SQL = {
    *(
        "partitioned_table_write",
        "compact_partitions",
        "cluster_device_climates",
        "forecast_hourly_temperature",
    ),
    *("predict_next_hour_anomaly", "impute_humidity", "discover_sensor_faults"),
    *(name for name in QUERIES if name.startswith("approx_")),
}
FULL_GROUP_SORT_QUERIES = [
    *(
        "transform_batches",
        "transform_whole_history",
        "hour_avg",
        "refresh_means_with_history",
        "expire_old_loads",
    ),
    *(
        "rolling_seven_day_means",
        "anomaly_episodes",
        "reporting_gaps",
        "stuck_sensor_runs",
        "sudden_jumps",
    ),
    *("stream_rolling_means", "learn_anomaly_thresholds"),
]


def check(spark, name: str, data_dir: str) -> int:
    query_kwargs = {"now": SQL_NOW} if name in TIMESTAMPED_QUERIES else {}
    result = QUERIES[name](spark, data_dir, **query_kwargs).toArrow()
    assert_same_rows(result, run_sql(SQL_STATEMENTS[name], data_dir))
    return result.num_rows


def test_every_query_has_reference_sql_or_is_exempt():
    assert set(QUERIES) - set(SQL_STATEMENTS) == QUERIES_WITHOUT_SQL


@pytest.fixture(scope="module")
def checked(
    request, spark, small_dir, odd_dir, empty_dir
) -> dict[tuple[str, str], Future]:
    """Return a future per selected case of the next three tests, run concurrently as small jobs leave cores idle."""
    data_dirs = {
        "test_on_typical_data": small_dir,
        "test_on_odd_data": odd_dir,
        "test_on_no_data": empty_dir,
    }
    selected = [
        item for item in request.session.items if item.originalname in data_dirs
    ]
    cases = [
        (item.callspec.params["name"], data_dirs[item.originalname])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(check, spark, *case) for case in cases}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_on_typical_data(checked, small_dir, name):
    checked[name, small_dir].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_on_odd_data(checked, odd_dir, name):
    assert checked[name, odd_dir].result() > 0


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_on_no_data(checked, empty_dir, name):
    if name == "ingest_raw_files":
        assert isinstance(checked[name, empty_dir].exception(), FileNotFoundError)
    else:
        assert checked[name, empty_dir].result() == 0


@pytest.mark.parametrize("name", FULL_GROUP_SORT_QUERIES)
def test_matches_sql_with_sliced_groups(spark, odd_dir, tiny_slices, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["ingest_raw_files", "hourly_run", "stream_anomaly_alerts"]
)
def test_matches_sql_with_empty_config(spark, tmp_path, name):
    reading = {
        "reading_id": 1,
        "batch_hour": at(1),
        "device_id": "a",
        "event_ts": str(at(1)),
        "temperature": 99.0,
    }
    listing_entry = {"file_path": "raw/config/[new]: ../devices.csv", "is_file": True}
    check(
        spark,
        name,
        write_tables(tmp_path, telemetry_raw=[reading], bucket_listing=[listing_entry]),
    )


def test_partitioned_table_write_preserves_all_rows(spark, odd_dir):
    partitions = tables.partitioned_table_write(spark, odd_dir).toArrow()
    assert set(partitions["data_files"].to_pylist()) == {1}
    contents = partitions.drop_columns("data_files")
    assert_same_rows(
        contents,
        run_sql(tables_sql.PARTITION_CONTENTS, odd_dir).select(contents.column_names),
    )


@pytest.mark.parametrize(("data", "files_before"), [("small_dir", 4), ("odd_dir", 8)])
def test_compaction_preserves_rows_in_one_file_per_partition(
    request, spark, data, files_before
):
    """In the edge-case data, each of the four loads adds a second file for rows in the wrong partition."""
    data_dir = request.getfixturevalue(data)
    partitions = tables.compact_partitions(spark, data_dir).toArrow()
    assert max(partitions["files_before"].to_pylist()) == files_before
    assert set(partitions["files_after"].to_pylist()) == {1}
    contents = partitions.drop_columns(["files_before", "files_after"])
    assert_same_rows(
        contents,
        run_sql(tables_sql.PARTITION_CONTENTS, data_dir).select(contents.column_names),
    )

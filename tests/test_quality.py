import csv
import math
from pathlib import Path

from pyspark.sql.functions import lit

from dewline.operators.quality import find_issues
from dewline.plans import stages
from dewline.schemas import ISSUE_HEADER, RUN_HISTORY, STAGE_TIMES
from dewline.sources.frames import create_local_df
from tests.helpers import NOW, at, row_multiset, create_df

BATCH_SCHEMA = (
    "batch_hour timestamp_ntz, device_id long, event_ts timestamp_ntz, calibrated_temperature double, "
    "calibrated_humidity long, anomaly_flag boolean"
)


def dirty_batch(spark, hour):
    rows = [
        (1, at(1, 1), 100.0, 5, True),
        (1, at(1, 1), math.nan, 10, False),
        (1, at(1, 2), 20.0, 20, False),
    ]
    return create_df(spark, BATCH_SCHEMA, [(hour, *row) for row in rows])


def clean_batch(spark, hour):
    """Return a batch with no quality issues. The second row has anomaly_flag set despite being within thresholds."""
    return create_df(
        spark,
        BATCH_SCHEMA,
        [(hour, device, at(5, device), 20.0, 55, device == 2) for device in (1, 2, 3)],
    )


def read_csv_rows(directory: str) -> list[list[str]]:
    (file,) = Path(directory).glob("*.csv")
    return list(csv.reader(file.read_text(encoding="utf-8").splitlines()))


def test_dirty_batch_fails_five_checks(spark):
    assert row_multiset(
        find_issues(dirty_batch(spark, at(1)), scope=())
    ) == row_multiset(
        [
            (
                "null_check",
                "calibrated_temperature",
                1,
                "Column 'calibrated_temperature' has 1 nulls",
            ),
            ("duplicate_check", "device_id + event_ts", 1, "1 duplicate records found"),
            ("outlier_check", "calibrated_temperature", 1, "1 temperature outliers"),
            ("outlier_check", "calibrated_humidity", 1, "1 humidity outliers"),
            (
                "type_mismatch",
                "calibrated_temperature",
                3,
                "Non-numeric values found in 'calibrated_temperature'",
            ),
        ]
    )


def test_clean_and_empty_batches_have_no_issues(spark):
    assert find_issues(clean_batch(spark, at(1))).isEmpty()
    assert find_issues(create_df(spark, BATCH_SCHEMA, []), scope=()).isEmpty()


def test_string_measurements_and_missing_calibration_are_reported(spark):
    df = create_df(
        spark,
        "device_id long, event_ts date, humidity string",
        [(1, None, t) for t in ("1e3", "abc", "2")],
    )
    assert row_multiset(
        find_issues(df, scope=()), "issue_type", "column_name", "issue_count"
    ) == row_multiset(
        [
            ("null_check", "event_ts", 3),
            ("duplicate_check", "device_id + event_ts", 2),
            ("calibration_check", "calibrated_temperature/humidity", 0),
            ("type_mismatch", "humidity", 3),
        ]
    )


def test_report_is_single_csv_in_check_order(spark, warehouse):
    special_col = 'load, in "%".'
    stages.validate(
        warehouse,
        dirty_batch(spark, at(9, 2)).withColumn(special_col, lit(None)),
        [at(9, 2)],
        NOW,
    )
    header, *rows = read_csv_rows(warehouse.folder.path("quality/batch=2025-03-09T02"))
    assert tuple(header) == ISSUE_HEADER
    issue_types = [row[0].partition("_")[0] for row in rows]
    assert issue_types == ["null", "null", "duplicate", "outlier", "outlier", "type"]
    assert [
        "null_check",
        special_col,
        "3",
        f"Column '{special_col}' has 3 nulls",
        NOW.isoformat(),
    ] in rows
    assert (at(9, 2), special_col, NOW) in row_multiset(
        warehouse.issues.read(), "batch_hour", "column_name", "validation_ts"
    )


def test_revalidating_batch_overwrites_only_its_report(spark, warehouse):
    hours = [at(1, 1), at(1, 2)]
    stages.validate(
        warehouse,
        dirty_batch(spark, hours[0]).union(dirty_batch(spark, hours[1])),
        hours,
        NOW,
    )
    stages.validate(warehouse, clean_batch(spark, hours[0]), hours[:1], NOW)
    assert read_csv_rows(warehouse.folder.path("quality/batch=2025-03-01T01")) == [
        list(ISSUE_HEADER)
    ]
    assert row_multiset(warehouse.issues.read(), "batch_hour") == {(hours[1],): 5}


def test_run_history_counts_anomaly_flags_and_issues_and_keeps_earlier_runs(
    spark, warehouse
):
    empty_timings_df = create_local_df(spark, [], STAGE_TIMES)
    stages.report(warehouse, clean_batch(spark, at(1)), [at(1)], empty_timings_df, NOW)
    assert (
        read_csv_rows(warehouse.folder.path("reports/run_history"))[0]
        == RUN_HISTORY.names
    )

    stages.validate(warehouse, dirty_batch(spark, at(9, 2)), [at(9, 2)], NOW)
    stages.report(
        warehouse, dirty_batch(spark, at(9, 2)), [at(9, 2)], empty_timings_df, NOW
    )
    null_timings = (None,) * 5
    assert row_multiset(warehouse.run_history.read()) == row_multiset(
        [(at(1), NOW, 3, 1, 0, *null_timings), (at(9, 2), NOW, 3, 1, 5, *null_timings)]
    )

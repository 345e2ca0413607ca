import math
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dewline.filesystem import Folder
from dewline.functions.paths import hourly_file
from dewline.functions.times import time_literal
from dewline.operators.calibration import deduplicate_config
from dewline.schemas import (
    BIGINT,
    CALIBRATION,
    CONFIG_HEADER,
    RAW_READINGS,
    TEXT,
    build_schema,
)
from dewline.scratch import create_scratch_dir
from dewline.sources.config_csv import read_config, write_config
from dewline.sources.frames import create_local_df
from dewline.sources.replay import prepare_readings_replay
from dewline.streaming.runner import StreamOptions, start_hours_stream
from tests.helpers import (
    at,
    row_multiset,
    create_df,
    land_config,
    land_hour,
    land_text,
    values,
)


def collect_streamed_hours(
    landing, checkpoint: Path, max_files: int | None = None
) -> list[list]:
    batches = []
    options = StreamOptions(str(checkpoint), max_files=max_files)
    start_hours_stream(
        landing, options, lambda batch: batches.append(batch.hours)
    ).awaitTermination()
    return batches


def test_read_hours_derives_batch_hour_from_path_and_preserves_row_order(landing):
    land_hour(landing, at(9, 2), [(device_id, at(1), 1.0, 2.0) for device_id in "cab"])
    readings_df = landing.read_hours([at(9, 2)])
    assert (
        readings_df.dtypes == landing.read_hours([]).dtypes
        and readings_df.columns == RAW_READINGS.names
    )
    assert values(readings_df, "device_id", "reading_id") == list("cab")
    assert row_multiset(readings_df, "batch_hour") == {(at(9, 2),): 3}


def test_read_hours_preserves_extra_columns_from_any_file(landing):
    land_hour(landing, at(1, 1), [("a", at(1), 1.0, 2.0)])
    land_hour(landing, at(1, 2), [("b", at(1), 1.0, 2.0)], battery=[80])
    assert row_multiset(
        landing.read_hours([at(1, 1), at(1, 2)]), "device_id", "battery"
    ) == row_multiset([("a", None), ("b", 80)])


def test_read_hours_merges_files_with_conflicting_column_types(spark, landing):
    for hour in (1, 3):
        land_hour(landing, at(9, hour), [("a", at(9, hour), 1.0, 2.5)])
    conflicting_types_df = create_df(
        spark,
        "device_id long, event_ts timestamp_ntz, humidity long",
        [(7, at(9, 2), 40)],
    )
    conflicting_types_df.write.parquet(landing.folder.path(hourly_file(at(9, 2))))
    landing.mark_complete(hourly_file(at(9, 2)))
    assert row_multiset(
        landing.read_hours([at(9, 1), at(9, 2), at(9, 3)]),
        "device_id",
        "event_ts",
        "humidity",
    ) == row_multiset(
        [
            ("a", str(at(9, 1)), 2.5),
            ("7", str(at(9, 2)), 40.0),
            ("a", str(at(9, 3)), 2.5),
        ]
    )


def test_read_hours_widens_extra_column_types_without_data_loss(landing):
    for hour, (volts, note) in enumerate([(1, 1), (2.5, "two"), (3, 3)]):
        land_hour(
            landing, at(1, hour), [("a", at(1), 1.0, 2.0)], volts=[volts], note=[note]
        )
    readings_df = landing.read_hours(landing.landed_hours())
    assert row_multiset(readings_df, "volts", "note") == row_multiset(
        [(1.0, "1"), (2.5, "two"), (3.0, "3")]
    )


def test_multipart_config_is_ignored_until_complete_and_preserves_line_order(
    landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    land_config(landing, "a,soil,9,0,2025-03-01")
    parts = [
        ["a,soil,1,0,"],
        [f"{n},soil,1,0," for n in range(2000)] + ["a,soil,2,0,"],
        [],
        ["z,soil,1,0,"],
    ]
    for part_index, lines in enumerate(parts):
        text = "".join(f"{line}\n" for line in (",".join(CONFIG_HEADER), *lines))
        land_text(
            landing, f"raw/config/2025-03-08/devices.csv/part-{part_index}.csv", text
        )
    assert (
        landing.read_config().first().cal_scale == 9
        and len(landing.config_snapshots()) == 1
    )

    landing.mark_complete("raw/config/2025-03-08/devices.csv")
    config_df = landing.read_config()
    assert row_multiset(config_df, "line_id", "device_id") == row_multiset(
        list(enumerate(["a", *map(str, range(2000)), "a", "z"], 1))
    )
    assert (
        deduplicate_config(config_df).filter("device_id = 'a'").first().cal_scale == 2
        and len(landing.config_snapshots()) == 2
    )


def test_missing_hour_or_config_raises_file_not_found(landing):
    land_text(landing, hourly_file(at(1)) + ".tmp", "made-up partial upload")
    assert landing.landed_hours(at(1), at(2)) == []
    with pytest.raises(FileNotFoundError, match="2025-03-01/00"):
        landing.read_hours([at(1)])
    with pytest.raises(FileNotFoundError, match="config"):
        landing.read_config()


def test_read_config_selects_latest_csv_by_path_and_maps_columns_by_header(landing):
    reordered_header = "\ufeffoffset,notes,device_id,scale"
    land_config(
        landing,
        '0.5,"x, ""y""", a ,1.1',
        'bad,,"",',
        ",,,2",
        day="2025-03-08",
        header=reordered_header,
    )
    land_config(landing, "old,soil,1,0,2025-03-01")
    for name in (
        "2025-03-15/devices.CSV",
        "2025-03-15/devices.csv.tmp",
        "notes.txt",
        "upload.csv/_started",
    ):
        land_text(landing, f"raw/config/{name}", "made-up clutter")
    assert landing.latest_config_path() == "raw/config/2025-03-08/devices.csv"
    assert list(landing.config_snapshots()) == [date(2025, 3, 1), date(2025, 3, 8)]
    assert [
        tuple(row)[1:] for row in landing.read_config().orderBy("line_id").collect()
    ] == [
        (" a ", None, 1.1, 0.5, None, 'x, "y"'),
        ("", None, None, None, None, None),
        (None, None, 2.0, None, None, None),
    ]


def test_header_only_config_replaces_previous_snapshot(landing):
    land_config(landing, "a,soil,1,0,2025-03-01")
    land_config(landing, day="2025-03-08")
    assert landing.read_config().isEmpty()


def test_large_hour_is_split_into_part_files_and_streamed_in_one_batch_despite_file_limit(
    spark, landing, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    readings_df = spark.range(50_000, numPartitions=4).select(
        col("id").cast("string").alias("device_id"),
        time_literal(at(9, 2)).alias("batch_hour"),
    )
    prepare_readings_replay(readings_df, landing).land()
    assert (
        len(list(Path(landing.folder.path(hourly_file(at(9, 2)))).glob("part-*"))) > 1
    )
    assert (
        landing.read_hours([at(9, 2)]).select("reading_id").distinct().count() == 50_000
    )

    assert collect_streamed_hours(landing, tmp_path / "checkpoint", max_files=1) == [
        [at(9, 2)]
    ]


def test_stream_reads_only_hourly_files(spark, landing, tmp_path):
    land_hour(landing, at(1), [("a", at(1), 1.0, 2.0)])
    invalid_paths = [
        "00/part-1.parquet",
        "01/telemetry.parquet.tmp",
        "02/telemetry.parquet.old/part-1",
    ]
    invalid_paths += [
        "03/Telemetry.parquet",
        "24/telemetry.parquet",
        "4/telemetry.parquet",
        "x/05/telemetry.parquet",
    ]
    for path in invalid_paths:
        land_text(landing, f"raw/telemetry/2025-03-01/{path}", "made-up clutter")
    assert collect_streamed_hours(landing, tmp_path / "checkpoint") == [[at(1)]]
    landing.mark_complete(hourly_file(at(1)))
    assert collect_streamed_hours(landing, tmp_path / "checkpoint") == []


def test_stream_emits_each_hour_exactly_once_across_many_batches(landing, tmp_path):
    for hour in range(23):
        land_hour(landing, at(1, hour), [])
    batches = collect_streamed_hours(landing, tmp_path / "checkpoint", max_files=1)
    assert sorted(batches) == [[at(1, hour)] for hour in range(23)]


def test_folder_rejects_overwrites_and_path_traversal(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "with [brackets]"))
    folder.create_text("a/b.txt", "é")
    assert (folder.glob("*/*.txt"), folder.read_text("a/b.txt")) == (["a/b.txt"], "é")
    with pytest.raises(FileExistsError):
        folder.create_text("a/b.txt", "other")
    with pytest.raises(ValueError):
        folder.create_text("../outside.txt", "")


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text('a,"\\ \t\n\r#\0\ufeff\u2028é', max_size=4),
        min_size=1,
        max_size=12,
    )
)
def test_config_csv_round_trips_arbitrary_strings(spark, texts):
    rows = [
        (line_id, text, text, 0.1 + 0.2, -math.inf, date(1, 1, 1))
        for line_id, text in enumerate(texts)
    ]
    path = create_scratch_dir(spark, "config")
    write_config(
        create_local_df(
            spark,
            rows,
            build_schema(build_schema(line_id=BIGINT, device_id=TEXT), CALIBRATION),
        ),
        path,
    )
    assert row_multiset(read_config(spark, path)) == row_multiset(rows)

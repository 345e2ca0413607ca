"""Streaming queries that incrementally update counts and means, with no limit on how late readings may arrive.

Every hourly file has late readings for many earlier hours, so upserting would rewrite most of the recent data on
each batch. Instead, a micro-batch only appends partial aggregates (counts and sums), which are merged on read. Once a
date accumulates many small loads, they are compacted into one.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    lit,
    log2,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dewline.filesystem import escape_glob
from dewline.functions.numbers import finite_or_null
from dewline.functions.readings import has_key
from dewline.functions.times import from_epoch_hour, to_epoch_hour
from dewline.operators.calibration import calibrate_with_latest_config, flag_anomalies
from dewline.operators.event_times import filter_keyed_readings
from dewline.plans.loading import create_telemetry_table
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import (
    BIGINT,
    CALIBRATED,
    DATE,
    DOUBLE,
    KEY,
    MEASURE_BY_SUFFIX,
    TEXT,
    TIME,
    build_schema,
)
from dewline.sources.landing import LandingZone, file_stream_reader
from dewline.sources.table import (
    COPIES_COLUMN,
    TableLayout,
    Table,
    date_of,
    parse_load_key,
)
from dewline.streaming.runner import (
    MicroBatch,
    StreamOptions,
    start_foreach_batch,
    start_readings_stream,
)

FOLD_AT_LOADS = 24

_TOTALS = build_schema(
    readings=BIGINT,
    anomalies=BIGINT,
    sum_temp=DOUBLE,
    count_temp=BIGINT,
    sum_humid=DOUBLE,
    count_humid=BIGINT,
)
_DEVICE_HOUR = build_schema(device_id=TEXT, hour_start=TIME, event_date=DATE)
_DEVICE_WEEK = build_schema(
    device_id=TEXT, window_start=DATE, window_end=DATE, magnitude=BIGINT
)
_FOLLOWED = (*KEY, *CALIBRATED, "anomaly_flag")


def track_hourly_means(
    landing: LandingZone,
    table: Table,
    options: StreamOptions,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the partial aggregates in ``table`` that :func:`hourly_means` reads."""
    table.create(
        build_schema(_DEVICE_HOUR, _TOTALS),
        TableLayout("event_date", sort_by=("device_id", "hour_start")),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        readings_df = flag_anomalies(
            calibrate_with_latest_config(
                filter_keyed_readings(batch_df), landing.read_config()
            ),
            rules,
        )
        totals = (
            readings_df.groupBy("device_id", to_epoch_hour("event_ts").alias("hour"))
            .agg(*_additive_aggregates(lit(1)))
            .withColumn("hour_start", from_epoch_hour("hour"))
            .withColumn("event_date", to_date("hour_start"))
        )
        _add_totals(batch, table, totals.drop("hour"))

    return start_readings_stream(landing, options, table, process_batch)


def hourly_means(table: Table) -> DataFrame:
    """Return ``readings``, ``anomalies`` and calibrated means per device and clock hour."""
    return _compute_means(table.read(), "device_id", "hour_start", "event_date")


def track_sliding_weeks(
    telemetry: Table, table: Table, options: StreamOptions, days: int = 7
) -> StreamingQuery:
    """Maintain the aggregates for :func:`sliding_weeks` from the inserts and deletes in the ``telemetry`` change feed.

    Compaction emits no changes. The first start writes to ``telemetry``, so it must not run concurrently with a load.
    """
    create_telemetry_table(telemetry)
    telemetry.publish_changes(_FOLLOWED)
    table.create(
        build_schema(_DEVICE_WEEK, _TOTALS),
        TableLayout("window_start", sort_by=("device_id",)),
    )

    def process_batch(changes_df: DataFrame, batch: MicroBatch) -> None:
        totals = (
            changes_df.filter(has_key())
            .groupBy("device_id", to_date("event_ts").alias("day"), _magnitude_bucket())
            .agg(*_additive_aggregates(col(COPIES_COLUMN)))
            .withColumn("days_back", explode(lit(list(range(days)))))
            .withColumn("window_start", date_sub("day", "days_back"))
            .withColumn("window_end", date_add("window_start", days))
        )
        _add_totals(batch, table, _merge_totals(totals.drop("day", "days_back")))

    schema = build_schema(
        telemetry.read([]).select(*_FOLLOWED).schema, **{COPIES_COLUMN: BIGINT}
    )
    reader = file_stream_reader(telemetry.spark, schema, options.max_files)
    return start_foreach_batch(
        reader.parquet(escape_glob(telemetry.changes_path)), options, process_batch
    )


def sliding_weeks(table: Table) -> DataFrame:
    """Return ``readings``, ``anomalies`` and calibrated means per device and window, sliding by one day."""
    return _compute_means(
        _merge_totals(table.read()).filter(col("readings") != 0),
        "device_id",
        "window_start",
        "window_end",
    )


def _additive_aggregates(copies: Column) -> list[Column]:
    """Build counts and sums with each row weighted by ``copies``. Unlike means, these can be merged incrementally."""

    def count_if(condition: Column) -> Column:
        return F.sum(when(condition, copies).otherwise(0))

    aggregates = [
        F.sum(copies).alias("readings"),
        count_if(col("anomaly_flag")).alias("anomalies"),
    ]
    for suffix, measure in MEASURE_BY_SUFFIX.items():
        value = finite_or_null(measure)
        aggregates += [
            F.sum(value * copies).alias(f"sum_{suffix}"),
            count_if(value.isNotNull()).alias(f"count_{suffix}"),
        ]
    return aggregates


def _magnitude_bucket() -> Column:
    """Bucket rows by magnitude so that extreme values are summed separately.

    Adding an extreme value to a floating-point sum loses precision that subtracting it later would not restore.
    """
    temperature, humidity = (
        floor(log2(greatest(F.abs(finite_or_null(name)), lit(1.0))) / 16)
        for name in CALIBRATED
    )
    return (temperature * 100 + humidity).alias("magnitude")


def _merge_totals(totals: DataFrame) -> DataFrame:
    keys = [name for name in totals.columns if name not in _TOTALS.names]
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _TOTALS.names]
    )


def _compute_means(totals: DataFrame, *keys: str) -> DataFrame:
    means = [
        try_divide(f"sum_{suffix}", f"count_{suffix}").alias(f"avg_{suffix}")
        for suffix in MEASURE_BY_SUFFIX
    ]
    return _merge_totals(totals.select(*keys, *_TOTALS.names)).select(
        *keys, "readings", "anomalies", *means
    )


def _add_totals(batch: MicroBatch, table: Table, totals: DataFrame) -> None:
    batch.commit(table, totals)
    state = table.state()
    changed_dates = [
        day for day, version in state.changed.items() if version == state.version
    ]
    if files_to_compact := _select_files_to_compact(table.files(changed_dates)):
        table.commit(
            _merge_totals(table.read(files_to_compact)),
            files_to_compact,
            operation="replace",
        )


def _select_files_to_compact(file_sizes: Mapping[str, int]) -> list[str]:
    """Return the files to compact for dates with at least ``FOLD_AT_LOADS`` loads.

    The largest load is skipped for as long as it exceeds the rest combined. This limits write amplification: a row is
    rewritten only when the compaction input is at least twice the size of its current load.
    """
    sizes_by_date, loads_to_compact = defaultdict(Counter), set()
    for name, size in file_sizes.items():
        sizes_by_date[date_of(name)][parse_load_key(name)] += size
    for day, load_sizes in sizes_by_date.items():
        candidates = (
            load_sizes.most_common() if len(load_sizes) >= FOLD_AT_LOADS else []
        )
        while candidates and 2 * candidates[0][1] > sum(size for _, size in candidates):
            del candidates[0]
        loads_to_compact |= {(day, load) for load, _ in candidates}
    return [
        name
        for name in file_sizes
        if (date_of(name), parse_load_key(name)) in loads_to_compact
    ]

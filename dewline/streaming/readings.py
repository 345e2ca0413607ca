"""Streaming jobs that write individual readings to append-only outputs."""

from functools import reduce

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, count, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.columns import is_true
from dewline.functions.readings import is_anomalous, is_cold, is_dry, is_hot
from dewline.operators.arrivals import first_arrivals
from dewline.operators.calibration import (
    calibrate,
    calibrate_with_latest_config,
    flag_anomalies,
    join_config,
    deduplicate_config,
)
from dewline.operators.event_times import filter_keyed_readings, with_parsed_time
from dewline.operators.groups import join_summary, last_rows_per_key
from dewline.operators.means import rolling_means
from dewline.operators.sequences import Sequences
from dewline.plans.loading import read_rows_in_hours
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import (
    BIGINT,
    BOOLEAN,
    CONFIG_SNAPSHOTS,
    DATE,
    DOUBLE,
    INT,
    KEY,
    TEXT,
    TIME,
    build_schema,
)
from dewline.scratch import cached, materialize_lookup, materialize
from dewline.sources.frames import event_hours, create_local_df
from dewline.sources.landing import LandingZone
from dewline.sources.table import TableLayout, Table
from dewline.streaming.runner import MicroBatch, StreamOptions, start_readings_stream

_CALIBRATED_VALUES_SCHEMA = build_schema(
    calibrated_temperature=DOUBLE, calibrated_humidity=DOUBLE
)
_READING_SCHEMA = build_schema(reading_id=BIGINT, device_id=TEXT, event_ts=TIME)
_FIRST_ARRIVALS_SCHEMA = build_schema(
    _READING_SCHEMA,
    batch_hour=TIME,
    temperature=DOUBLE,
    humidity=DOUBLE,
    sensor_type=TEXT,
    event_date=DATE,
)
_ROLLING_MEANS_SCHEMA = build_schema(
    _READING_SCHEMA, window_rows=INT, rolling_7d_temp=DOUBLE, rolling_7d_humid=DOUBLE
)
_RECENT_VALUES_SCHEMA = build_schema(
    _READING_SCHEMA, _CALIBRATED_VALUES_SCHEMA, batch_hour=TIME, delivery=INT
)
_APPLIED_CONFIG_SCHEMA = build_schema(
    reading_id=BIGINT,
    batch_hour=TIME,
    device_id=TEXT,
    snapshot_date=DATE,
    line_id=BIGINT,
    device_type=TEXT,
)
_CALIBRATED_READINGS_SCHEMA = build_schema(
    _APPLIED_CONFIG_SCHEMA, _CALIBRATED_VALUES_SCHEMA, anomaly_flag=BOOLEAN
)

ALERTS_SCHEMA = build_schema(
    build_schema(
        reading_id=BIGINT,
        batch_hour=TIME,
        device_id=TEXT,
        event_ts=TIME,
        device_type=TEXT,
    ),
    _CALIBRATED_VALUES_SCHEMA,
    is_hot=BOOLEAN,
    is_cold=BOOLEAN,
    is_dry=BOOLEAN,
)


def raise_alerts(
    landing: LandingZone,
    alerts: Table,
    options: StreamOptions,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append an alert for every hot, cold or dry reading, using the latest config as of stream startup."""
    alerts.create(ALERTS_SCHEMA)
    config = materialize_lookup(deduplicate_config(landing.read_config()))
    predicates = {"is_hot": is_hot, "is_cold": is_cold, "is_dry": is_dry}
    flag_columns = {
        name: is_true(predicate(rules)) for name, predicate in predicates.items()
    }

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        anomalies = with_parsed_time(
            calibrate(join_config(readings, config)).filter(is_anomalous(rules))
        )
        batch.commit(
            alerts, anomalies.withColumns(flag_columns).select(*ALERTS_SCHEMA.names)
        )

    return start_readings_stream(landing, options, alerts, process_batch)


def deduplicate(
    landing: LandingZone, output: Table, options: StreamOptions
) -> StreamingQuery:
    """Append the first reading received for each key to ``output``.

    The output table is also the deduplication state, so duplicates are dropped no matter how late they arrive. Each
    micro-batch reads only the existing keys in the event-time hours it covers.
    """
    output.create(_FIRST_ARRIVALS_SCHEMA, TableLayout("event_date", sort_by=KEY))

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        incoming = materialize(
            first_arrivals(readings).withColumn("event_date", to_date("event_ts"))
        )
        duplicates = read_rows_in_hours(output, event_hours(incoming)).join(
            incoming, list(KEY), "left_semi"
        )
        batch.commit(
            output,
            incoming.join(
                materialize_lookup(duplicates.select(*KEY)), list(KEY), "left_anti"
            ),
        )

    return start_readings_stream(landing, options, output, process_batch)


def carry_rolling_means(
    landing: LandingZone,
    output: Table,
    recent: Table,
    options: StreamOptions,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each reading's rolling means, computed over a window that spans files in arrival order.

    ``recent`` is the state table holding each device's last few values. It is committed after ``output``, so a failure
    between the two commits replays the micro-batch from the same state and updates only ``recent``.
    """
    output.create(_ROLLING_MEANS_SCHEMA)
    recent.create(_RECENT_VALUES_SCHEMA)
    sort_columns = ["delivery", "batch_hour", "event_ts", "reading_id"]
    lookback_rows = rules.rolling_rows - 1

    def add_rolling_means(df: DataFrame, _: list[str], window: WindowSpec) -> DataFrame:
        row_count = count("*").over(window.rowsBetween(-lookback_rows, 0)).cast("int")
        return df.withColumns(
            {"window_rows": row_count, **rolling_means(window, rules.rolling_rows)}
        )

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        recent_state = recent.state()
        calibrated = calibrate_with_latest_config(
            filter_keyed_readings(readings), landing.read_config()
        )
        df = calibrated.withColumn("delivery", lit(recent_state.version)).select(
            *_RECENT_VALUES_SCHEMA.names
        )
        with cached(df.unionByName(recent.read())) as df:
            sequences = Sequences(
                df,
                ["device_id"],
                sort_columns,
                ["batch_hour", "reading_id"],
                reach=lookback_rows,
            )
            means = sequences.look_back(add_rolling_means).filter(
                col("delivery") == recent_state.version
            )
            batch.commit(output, means.select(*_ROLLING_MEANS_SCHEMA.names))
            batch.commit(
                recent,
                last_rows_per_key(df, ["device_id"], sort_columns, lookback_rows),
                recent.files(),
            )

    return start_readings_stream(landing, options, recent, process_batch)


def calibrate_with_current_config(
    landing: LandingZone,
    output: Table,
    options: StreamOptions,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append every reading, calibrated with the latest config snapshot on or before the date of its file.

    Each micro-batch refreshes the snapshot listing and reads only the snapshots its files need.
    """
    spark = landing.spark
    output.create(_CALIBRATED_READINGS_SCHEMA)

    def process_batch(readings: DataFrame, batch: MicroBatch) -> None:
        paths = landing.config_snapshots()
        effective_dates = {
            hour: max((day for day in paths if day <= hour.date()), default=None)
            for hour in batch.hours
        }
        snapshots = [
            landing.read_config(paths[day])
            .withColumn("snapshot_date", lit(day))
            .select(*CONFIG_SNAPSHOTS.names)
            for day in set(effective_dates.values()) - {None}
        ]
        config = deduplicate_config(
            reduce(
                DataFrame.unionByName,
                snapshots,
                create_local_df(spark, [], CONFIG_SNAPSHOTS),
            )
        )
        snapshot_lookup = create_local_df(
            spark,
            effective_dates.items(),
            build_schema(batch_hour=TIME, snapshot_date=DATE),
        )
        joined = join_summary(
            readings.join(snapshot_lookup, "batch_hour"),
            config,
            ["device_id", "snapshot_date"],
        )
        batch.commit(
            output,
            flag_anomalies(calibrate(joined), rules).select(
                *_CALIBRATED_READINGS_SCHEMA.names
            ),
        )

    return start_readings_stream(landing, options, output, process_batch)

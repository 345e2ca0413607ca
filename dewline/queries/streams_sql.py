"""DuckDB SQL batch queries that reproduce the final output of the streaming queries."""

from dewline.queries.common_sql import (
    CALIBRATED_VALUES,
    CONFIG,
    HAS_KEY,
    READINGS,
    TABLE_COLUMNS,
    is_anomalous,
    count_if,
    finite,
    loaded,
    not_nan,
    parse_number,
    seconds_between,
    transformed,
)
from dewline.queries.tables_sql import STORAGE_TYPES

_TEMPERATURE = finite("calibrated_temperature")
_HUMIDITY = finite("calibrated_humidity")
_CALIBRATED = f"""{READINGS}, {CONFIG},
calibrated AS (SELECT *, {CALIBRATED_VALUES} FROM parsed LEFT JOIN last_line USING (device_id))"""

STREAM_FILE_INGEST = f"""
WITH {transformed()}, {loaded("transformed")}
SELECT reading_id, line_id, batch_hour, {TABLE_COLUMNS} FROM surviving
"""

INGEST_MIXED_FEEDS = f"""
WITH {READINGS}, {CONFIG},
feeds AS (
    SELECT * FROM parsed WHERE event_ts IS NOT NULL OR time_text IS NULL
    UNION ALL BY NAME
    SELECT * REPLACE ({parse_number("temperature")} AS temperature, {parse_number("humidity")} AS humidity)
    FROM ({STORAGE_TYPES})
),
calibrated AS (SELECT *, {CALIBRATED_VALUES} FROM feeds LEFT JOIN newest USING (device_id)), {loaded("calibrated")}
SELECT reading_id, row_id, line_id, batch_hour, device_id, event_ts,
       {not_nan("temperature")} AS temperature, {not_nan("humidity")} AS humidity, sensor_type, device_type,
       calibrated_temperature, calibrated_humidity, {is_anomalous()} AS anomaly_flag, battery_pct,
       {not_nan("signal_db")} AS signal_db, on_mains, booted_at, installed_on, supply_volts, fault_codes, firmware
FROM surviving
"""

STREAM_ANOMALY_ALERTS = f"""
WITH {_CALIBRATED}
SELECT reading_id, batch_hour, device_id, event_ts, device_type, calibrated_temperature, calibrated_humidity,
       coalesce(calibrated_temperature > 45, false) AS is_hot, coalesce(calibrated_temperature < -5, false) AS is_cold,
       coalesce(calibrated_humidity < 10, false) AS is_dry
FROM calibrated
WHERE {is_anomalous()}
"""

STREAM_DEDUPLICATE = f"""
WITH {READINGS}
SELECT device_id, event_ts, reading_id, batch_hour, temperature, humidity, sensor_type
FROM keyed
QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY batch_hour, reading_id) = 1
"""

STREAM_ROLLING_MEANS = f"""
WITH {_CALIBRATED}
SELECT reading_id, device_id, event_ts, (count(*) OVER last_seven)::INT AS window_rows,
       avg({_TEMPERATURE}) OVER last_seven AS rolling_7d_temp, avg({_HUMIDITY}) OVER last_seven AS rolling_7d_humid
FROM calibrated
WHERE {HAS_KEY}
WINDOW last_seven AS (PARTITION BY device_id ORDER BY batch_hour, event_ts, reading_id
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

STREAM_CONFIG_REFRESH = f"""
WITH dated AS (
    SELECT *, (SELECT max(snapshot_date) FROM device_config WHERE snapshot_date <= batch_hour::DATE) AS snapshot_date
    FROM telemetry_raw
),
lines AS (SELECT * FROM device_config QUALIFY line_id = max(line_id) OVER (PARTITION BY snapshot_date, device_id)),
calibrated AS (
    SELECT reading_id, batch_hour, device_id, snapshot_date, line_id, device_type, {CALIBRATED_VALUES}
    FROM dated LEFT JOIN lines USING (device_id, snapshot_date)
)
SELECT *, {is_anomalous()} AS anomaly_flag FROM calibrated
"""

STREAM_HOURLY_MEANS = f"""
WITH {_CALIBRATED}
SELECT device_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
       avg({_TEMPERATURE}) AS avg_temp, avg({_HUMIDITY}) AS avg_humid, {count_if(is_anomalous())} AS anomalies
FROM calibrated
WHERE {HAS_KEY}
GROUP BY ALL
"""

STREAM_DEVICE_STATE = f"""
WITH {READINGS}
SELECT device_id, reading_id AS last_reading_id, event_ts AS last_event_ts,
       {not_nan("temperature")} AS last_temperature, {not_nan("humidity")} AS last_humidity,
       count(*) OVER device AS readings, max(batch_hour) OVER device AS last_batch,
       max(batch_hour) OVER device + INTERVAL 24 HOUR < (SELECT max(batch_hour) FROM telemetry_raw) AS is_quiet
FROM keyed
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (device ORDER BY event_ts DESC, batch_hour DESC, reading_id DESC) = 1
"""

STREAM_ONLINE_SESSIONS = f"""
WITH {READINGS},
marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) + INTERVAL 6 HOUR AS opens
    FROM keyed
),
numbered AS (SELECT *, {count_if("opens")} OVER (PARTITION BY device_id ORDER BY event_ts) AS session_no FROM marked)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS readings,
       {seconds_between("min(event_ts)", "max(event_ts)")} AS duration_sec
FROM numbered
GROUP BY device_id, session_no
"""

STREAM_QUALITY_COUNTERS = f"""
WITH {_CALIBRATED}
SELECT batch_hour, count(*) AS readings, {count_if("device_id IS NULL")} AS null_ids,
       {count_if("time_text IS NULL")} AS null_times, {count_if("invalid")} AS invalid_times,
       count(*) - count({not_nan("temperature")}) AS missing_temperature,
       count(*) - count({not_nan("humidity")}) AS missing_humidity, {count_if("line_id IS NULL")} AS unconfigured,
       {count_if("NOT invalid")} - count(DISTINCT row(device_id, event_ts)) FILTER (WHERE NOT invalid) AS duplicates
FROM (SELECT *, time_text IS NOT NULL AND event_ts IS NULL AS invalid FROM calibrated)
GROUP BY batch_hour
"""

STREAM_SLIDING_WEEK = f"""
SELECT device_id, window_start, window_start + 7 AS window_end, count(*) AS readings,
       {count_if("anomaly_flag")} AS anomalies, avg({_TEMPERATURE}) AS avg_temp, avg({_HUMIDITY}) AS avg_humid
FROM (SELECT *, event_ts::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM stored_telemetry WHERE {HAS_KEY})
GROUP BY device_id, window_start
"""

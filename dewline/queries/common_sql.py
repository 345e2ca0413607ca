"""DuckDB SQL fragments shared by the ``*_sql`` modules, written for clarity and correctness over performance."""

from datetime import datetime

from dewline.schemas import CALIBRATED, MEASURES, TELEMETRY_TABLE

# Pass this as ``now`` to queries that timestamp their rows so that their output matches the reference SQL.
SQL_NOW = datetime(2025, 3, 17, 0, 5)
NOW_LITERAL = f"TIMESTAMP '{SQL_NOW}'"
TABLE_COLUMNS = ", ".join(TELEMETRY_TABLE.names)
HAS_KEY = "device_id IS NOT NULL AND event_ts IS NOT NULL"
FILE_PATH = (
    "'raw/telemetry/' || strftime(batch_hour, '%Y-%m-%d/%H') || '/telemetry.parquet'"
)
CONFIG_PATH = "'raw/config/' || snapshot_date::VARCHAR || '/devices.csv'"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def not_nan(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def is_anomalous(
    temperature: str = "calibrated_temperature", humidity: str = "calibrated_humidity"
) -> str:
    return f"coalesce({not_nan(temperature)} > 45 OR {temperature} < -5 OR {humidity} < 10, false)"


def parse_number(expr: str) -> str:
    trimmed = rf"regexp_replace({expr}, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"
    pattern = f"{DECIMAL_PATTERN}|[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


CALIBRATED_VALUES = ", ".join(
    f"{not_nan(f'({measure} * cal_scale + cal_offset)')} AS calibrated_{measure}"
    for measure in MEASURES
)

# CTEs: ``parsed`` is all raw rows with parsed timestamps; ``keyed`` keeps those with a device ID and a valid timestamp.
READINGS = rf"""
parsed AS (
    SELECT * EXCLUDE (event_ts), event_ts AS time_text,
           CASE WHEN regexp_full_match(
                         event_ts, '\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                     AND event_ts NOT LIKE '0000%'
                THEN TRY_CAST(event_ts AS TIMESTAMP) END AS event_ts
    FROM telemetry_raw
),
keyed AS (SELECT * FROM parsed WHERE {HAS_KEY})"""

# CTEs: ``newest`` is the latest config snapshot; ``last_line`` deduplicates it to the last line per device.
CONFIG = """
newest AS (SELECT * FROM device_config WHERE snapshot_date = (SELECT max(snapshot_date) FROM device_config)),
last_line AS (SELECT * FROM newest QUALIFY line_id = max(line_id) OVER (PARTITION BY device_id))"""

PENDING = f"""
pending AS (
    SELECT DISTINCT batch_hour, {FILE_PATH} AS file_path
    FROM telemetry_raw
    WHERE {FILE_PATH} NOT IN (SELECT l.file_path FROM processed_ledger l)
)"""


def transformed(scope: str = "batch_hour, ") -> str:
    """Build the ``transformed`` CTE: raw readings enriched with config, anomaly flags and means within ``scope``."""
    mean_exprs = []
    for suffix, measure in zip(("temp", "humid"), CALIBRATED, strict=True):
        for prefix, period in (("hour_avg", "event_hour"), ("day_avg", "event_date")):
            mean = not_nan(
                f"avg({measure}) OVER (PARTITION BY {scope}device_id, {period})"
            )
            mean_exprs.append(
                f"CASE WHEN {HAS_KEY} THEN {mean} END AS {prefix}_{suffix}"
            )
        rolling_mean = f"avg({finite(measure)}) OVER last_seven"
        mean_exprs.append(
            f"CASE WHEN device_id IS NOT NULL THEN {rolling_mean} END AS rolling_7d_{suffix}"
        )
    cleaned_columns = ", ".join(
        f"{not_nan(name)} AS {name}" for name in (*MEASURES, "cal_scale", "cal_offset")
    )
    return f"""{READINGS}, {CONFIG},
enriched AS (
    SELECT reading_id, line_id, batch_hour, device_id, event_ts, sensor_type, device_type, calibration_date,
           {CALIBRATED_VALUES}, {cleaned_columns}, event_ts::DATE AS event_date, hour(event_ts)::INT AS event_hour
    FROM parsed LEFT JOIN newest USING (device_id)
    WHERE event_ts IS NOT NULL OR time_text IS NULL
),
transformed AS (
    SELECT *, {NOW_LITERAL} AS ingestion_ts, {is_anomalous()} AS anomaly_flag, {", ".join(mean_exprs)}
    FROM enriched
    WINDOW last_seven AS (PARTITION BY {scope}device_id ORDER BY event_ts NULLS LAST, reading_id, line_id
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""


def loaded(batches_table: str) -> str:
    """Build the upsert CTEs: ``surviving`` (batch rows not superseded by a later batch) and ``loaded`` (the result)."""
    return f"""
surviving AS (
    SELECT * FROM {batches_table}
    QUALIFY NOT ({HAS_KEY}) OR batch_hour = max(batch_hour) OVER (PARTITION BY device_id, event_ts)
),
loaded AS (
    SELECT * FROM stored_telemetry ANTI JOIN surviving USING (device_id, event_ts)
    UNION ALL BY NAME
    SELECT * FROM surviving
)"""


def unpivot_measures(
    table: str,
    temperature: str = "calibrated_temperature",
    humidity: str = "calibrated_humidity",
) -> str:
    """Build a subquery that unpivots to ``measure``/``value`` rows, dropping null device IDs and non-finite values."""
    return f"""(
    SELECT * FROM (SELECT *, 'temperature' AS measure, {temperature} AS value FROM {table}
                   UNION ALL SELECT *, 'humidity', {humidity} FROM {table})
    WHERE device_id IS NOT NULL AND isfinite(value)
)"""

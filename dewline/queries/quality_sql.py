"""DuckDB SQL equivalents of the data quality queries."""

from pyspark.sql.types import DoubleType, FloatType, StructType

from dewline.queries.common_sql import (
    NOW_LITERAL,
    HAS_KEY,
    READINGS,
    count_if,
    not_nan,
    parse_number,
)
from dewline.schemas import (
    CALIBRATED,
    LOGGER_READINGS,
    MEASURES,
    STAGED_BATCHES,
    TELEMETRY_TABLE,
    TEXT,
)


def _issue_sql(
    table: str,
    issue_type: str,
    column: str,
    count_expr: str,
    description: str,
    failure_condition: str | None = None,
) -> str:
    return f"""
SELECT batch_hour, '{issue_type}' AS issue_type, '{column}' AS column_name, ({count_expr})::BIGINT AS issue_count,
       replace('{description}', '<n>', ({count_expr})::VARCHAR) AS description
FROM {table} GROUP BY batch_hour HAVING {failure_condition or f"{count_expr} > 0"}
"""


def _null_checks_sql(table: str, schema: StructType) -> str:
    checks = []
    for field in schema:
        value_expr = (
            not_nan(field.name)
            if isinstance(field.dataType, DoubleType | FloatType)
            else field.name
        )
        description = f"Column ''{field.name}'' has <n> nulls"
        checks.append(
            _issue_sql(
                table,
                "null_check",
                field.name,
                count_if(f"{value_expr} IS NULL"),
                description,
            )
        )
    return "UNION ALL".join(checks)


def _duplicate_check_sql(table: str) -> str:
    count_expr = "count(*) - count(DISTINCT row(device_id, event_ts))"
    return _issue_sql(
        table,
        "duplicate_check",
        "device_id + event_ts",
        count_expr,
        "<n> duplicate records found",
    )


def _temperature_outlier_check_sql(table: str) -> str:
    count_expr = count_if(f"{not_nan('calibrated_temperature')} NOT BETWEEN -5 AND 45")
    return _issue_sql(
        table,
        "outlier_check",
        "calibrated_temperature",
        count_expr,
        "<n> temperature outliers",
    )


def _humidity_outlier_check_sql(table: str) -> str:
    count_expr = count_if("calibrated_humidity < 10")
    return _issue_sql(
        table,
        "outlier_check",
        "calibrated_humidity",
        count_expr,
        "<n> humidity outliers",
    )


def _type_checks_sql(table: str, schema: StructType) -> str:
    checks = []
    for name in (name for name in (*MEASURES, *CALIBRATED) if name in schema.names):
        numeric_expr = (
            parse_number(name) if schema[name].dataType == TEXT else not_nan(name)
        )
        description = f"Non-numeric values found in ''{name}''"
        checks.append(
            _issue_sql(
                table,
                "type_mismatch",
                name,
                "count(*)",
                description,
                f"bool_or({numeric_expr} IS NULL)",
            )
        )
    return "UNION ALL".join(checks)


def all_checks_sql(table: str, schema: StructType) -> str:
    """Build a query that runs all quality checks on the calibrated batches in ``table``."""
    checks = [
        _null_checks_sql(table, schema),
        _duplicate_check_sql(table),
        _temperature_outlier_check_sql(table),
        _humidity_outlier_check_sql(table),
    ]
    return "UNION ALL".join([*checks, _type_checks_sql(table, schema)])


STAGED_ISSUES = all_checks_sql("staged_batches", STAGED_BATCHES)

QUALITY_REPORT = f"""
WITH one_batch AS (SELECT *, 0 AS batch_hour FROM stored_telemetry)
SELECT * EXCLUDE (batch_hour), {NOW_LITERAL} AS validation_ts FROM ({all_checks_sql("one_batch", TELEMETRY_TABLE)})
"""

NULL_CHECK = _null_checks_sql("staged_batches", STAGED_BATCHES)
DUPLICATE_CHECK = _duplicate_check_sql("staged_batches")
CALIBRATION_CHECK = _issue_sql(
    "logger_readings",
    "calibration_check",
    "calibrated_temperature/humidity",
    "0",
    "Missing calibrated columns",
    "true",
)
TEMPERATURE_OUTLIER_CHECK = _temperature_outlier_check_sql("staged_batches")
HUMIDITY_OUTLIER_CHECK = _humidity_outlier_check_sql("staged_batches")
TYPE_MISMATCH_CHECK = _type_checks_sql("logger_readings", LOGGER_READINGS)

VALIDATE_UNCALIBRATED_FILES = "UNION ALL".join(
    [
        _null_checks_sql("logger_readings", LOGGER_READINGS),
        _duplicate_check_sql("logger_readings"),
        CALIBRATION_CHECK,
        TYPE_MISMATCH_CHECK,
    ]
)

COERCE_TEXT_MEASURES = f"""
SELECT row_id, device_id, t AS temperature, h AS humidity,
       l.temperature IS NOT NULL AND t IS NULL AS temperature_rejected,
       l.humidity IS NOT NULL AND h IS NULL AS humidity_rejected
FROM (SELECT *, {parse_number("temperature")} AS t, {parse_number("humidity")} AS h FROM logger_readings) l
"""

TEMPERATURE_OUTLIERS = f"""
SELECT row_id, batch_hour, device_id, event_ts, device_type, calibrated_temperature,
       CASE WHEN calibrated_temperature > 45 THEN 'hot' ELSE 'cold' END AS direction,
       greatest(calibrated_temperature - 45, -5 - calibrated_temperature) AS excess
FROM staged_batches
WHERE {not_nan("calibrated_temperature")} NOT BETWEEN -5 AND 45
"""

HUMIDITY_OUTLIERS = """
SELECT row_id, batch_hour, device_id, event_ts, device_type, calibrated_humidity,
       10 - calibrated_humidity AS shortfall
FROM staged_batches
WHERE calibrated_humidity < 10
"""

QUARANTINE_BAD_READINGS = f"""
WITH screened AS (
    SELECT row_id, batch_hour, concat_ws(',',
        CASE WHEN NOT ({HAS_KEY}) THEN 'null_key' END,
        CASE WHEN {not_nan("temperature")} IS NULL OR {not_nan("humidity")} IS NULL THEN 'missing_measure' END,
        CASE WHEN {not_nan("cal_scale")} IS NULL OR {not_nan("cal_offset")} IS NULL THEN 'unconfigured' END,
        CASE WHEN row_id > min(row_id) OVER (PARTITION BY batch_hour, device_id, event_ts) THEN 'duplicate' END,
        CASE WHEN {not_nan("calibrated_temperature")} NOT BETWEEN -5 AND 45 THEN 'temperature_outlier' END,
        CASE WHEN calibrated_humidity < 10 THEN 'humidity_outlier' END) AS reasons
    FROM staged_batches
)
SELECT row_id, batch_hour, CASE WHEN reasons = '' THEN 'clean' ELSE 'quarantine' END AS destination, reasons
FROM screened
"""

DUPLICATE_KEY_REPORT = f"""
WITH {READINGS}
SELECT device_id, event_ts, count(*) AS copies, count(DISTINCT batch_hour) AS files,
       min(batch_hour) AS first_batch, max(batch_hour) AS last_batch,
       count(DISTINCT row({not_nan("temperature")}, {not_nan("humidity")}, sensor_type)) AS variants,
       variants > 1 AS is_conflict
FROM parsed
WHERE event_ts IS NOT NULL OR time_text IS NULL
GROUP BY device_id, event_ts
HAVING count(*) > 1
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {READINGS},
lagged AS (SELECT *, date_diff('hour', date_trunc('hour', event_ts), batch_hour) AS late FROM parsed)
SELECT batch_hour::DATE AS batch_date,
       CASE WHEN late IS NULL THEN 'unknown' WHEN late < 0 THEN 'ahead' WHEN late = 0 THEN 'on_time'
            WHEN late <= 24 THEN 'within_day' WHEN late <= 168 THEN 'within_week' ELSE 'older' END AS lateness,
       count(*) AS readings, count(DISTINCT device_id) AS devices, count(DISTINCT event_ts::DATE) AS event_dates,
       min(late) AS min_lag_hours, max(late) AS max_lag_hours
FROM lagged
GROUP BY ALL
"""

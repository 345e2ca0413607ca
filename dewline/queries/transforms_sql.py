"""DuckDB SQL equivalents of the transform queries."""

from dewline.queries.common_sql import (
    CALIBRATED_VALUES,
    CONFIG,
    READINGS,
    TABLE_COLUMNS,
    is_anomalous,
    transformed,
)
from dewline.queries.runs_sql import TRANSFORM_BATCHES

_WHOLE_HISTORY = f"WITH {transformed(scope='')} SELECT reading_id, line_id"

TRANSFORM_TELEMETRY = TRANSFORM_BATCHES

TRANSFORM_WHOLE_HISTORY = f"SELECT * EXCLUDE (ingestion_ts) FROM ({_WHOLE_HISTORY}, {TABLE_COLUMNS} FROM transformed)"

ENRICH_CONFIG = f"WITH {CONFIG} SELECT * EXCLUDE (snapshot_date) FROM telemetry_raw LEFT JOIN newest USING (device_id)"

CALIBRATE = (
    f"SELECT reading_id, line_id, device_id, {CALIBRATED_VALUES} FROM ({ENRICH_CONFIG})"
)

ANOMALY_FLAG = f"SELECT *, {is_anomalous()} AS anomaly_flag FROM ({CALIBRATE})"

HOUR_AVG = f"{_WHOLE_HISTORY}, device_id, event_ts, event_hour, hour_avg_temp, hour_avg_humid FROM transformed"

DAY_AVG = f"{_WHOLE_HISTORY}, device_id, event_ts, event_date, day_avg_temp, day_avg_humid FROM transformed"

ROLLING_AVG = f"{_WHOLE_HISTORY}, device_id, event_ts, rolling_7d_temp, rolling_7d_humid FROM transformed"

PARSE_EVENT_TIMES = f"""
WITH {READINGS}
SELECT reading_id,
       CASE WHEN time_text IS NULL THEN 'missing' WHEN event_ts IS NULL THEN 'invalid' ELSE 'valid' END AS status,
       event_ts, event_ts::DATE AS event_date, hour(event_ts)::INT AS event_hour,
       strftime(event_ts, '%Y-%m-%d/%H') AS hour_key
FROM parsed
"""

POINT_IN_TIME_CALIBRATION = f"""
WITH {READINGS},
calibrated AS (
    SELECT reading_id, r.device_id, event_ts, snapshot_date, line_id, device_type, {CALIBRATED_VALUES}
    FROM parsed r LEFT JOIN device_config c ON r.device_id = c.device_id AND snapshot_date <= event_ts::DATE
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY snapshot_date DESC, line_id DESC) = 1
)
SELECT *, {is_anomalous()} AS anomaly_flag FROM calibrated
"""

SORTED_EXPORT = f"""
WITH {READINGS}
SELECT reading_id,
       row_number() OVER (ORDER BY device_id NULLS LAST, event_ts NULLS LAST, batch_hour, reading_id) AS sort_position,
       device_id, event_ts
FROM parsed
"""

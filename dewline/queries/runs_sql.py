"""DuckDB SQL equivalents of the pipeline run and stage queries."""

from dewline.queries.common_sql import (
    NOW_LITERAL,
    CONFIG_PATH,
    FILE_PATH,
    PENDING,
    TABLE_COLUMNS,
    count_if,
    loaded,
    transformed,
)
from dewline.queries.files_sql import LATEST_CONFIG
from dewline.queries.monitoring_sql import BATCH_SUMMARY, ISSUE_COUNT, STAGE_DURATIONS
from dewline.queries.quality_sql import STAGED_ISSUES, all_checks_sql
from dewline.schemas import TRANSFORMED

_BACKFILL_CTES = f"""{transformed()}, {PENDING},
due AS (SELECT * FROM transformed SEMI JOIN pending USING (batch_hour)), {loaded("due")}"""

HOURLY_RUN = f"""
WITH {transformed()}, {PENDING},
due AS (SELECT * FROM transformed WHERE batch_hour = (SELECT min(batch_hour) FROM pending)), {loaded("due")}
SELECT {TABLE_COLUMNS} FROM loaded
"""

CATCHUP_BACKFILL = f"WITH {_BACKFILL_CTES} SELECT {TABLE_COLUMNS} FROM loaded"

RESTART_AFTER_STOP = f"""
WITH {_BACKFILL_CTES}
SELECT batch_hour,
       (SELECT {count_if("time_text IS NOT NULL AND event_ts IS NULL")} FROM parsed r
        WHERE r.batch_hour = p.batch_hour) AS rows_quarantined,
       (SELECT count(*) FROM due r WHERE r.batch_hour = p.batch_hour) AS records_processed,
       (SELECT count(*) FROM due r WHERE r.batch_hour = p.batch_hour AND anomaly_flag) AS anomalies_detected,
       (SELECT count(*) FROM surviving r WHERE r.batch_hour = p.batch_hour) AS rows_surviving,
       1::BIGINT AS history_rows, 1::BIGINT AS ledger_entries
FROM pending p
"""

INGEST_RAW_FILES = f"""
WITH {PENDING},
config AS ({LATEST_CONFIG}),
ingested AS (
    SELECT batch_hour, count(*) AS telemetry_rows, (SELECT file_path FROM config) AS config_path,
           (SELECT count(*) FROM device_config WHERE {CONFIG_PATH} = (SELECT file_path FROM config)) AS config_rows
    FROM telemetry_raw SEMI JOIN pending USING (batch_hour)
    GROUP BY batch_hour
)
SELECT batch_hour, {FILE_PATH} AS file_path,
       CASE WHEN telemetry_rows IS NULL THEN 'skipped' ELSE 'ingested' END AS status,
       telemetry_rows, config_path, config_rows
FROM (SELECT DISTINCT batch_hour FROM telemetry_raw) LEFT JOIN ingested USING (batch_hour)
"""

TRANSFORM_BATCHES = f"""
WITH {transformed()}
SELECT reading_id, line_id, batch_hour, {", ".join(TRANSFORMED.names)} FROM transformed
"""

VALIDATE_BATCHES = f"SELECT *, {NOW_LITERAL} AS validation_ts FROM ({STAGED_ISSUES})"

LOAD_UPSERT = f"""
WITH {loaded("staged_batches")}
SELECT * EXCLUDE (row_id, batch_hour) REPLACE (calibration_date::VARCHAR AS calibration_date) FROM loaded
"""

RUN_REPORT = f"""
SELECT batch_hour, {NOW_LITERAL} AS run_ts, * EXCLUDE (batch_hour)
FROM ({BATCH_SUMMARY}) JOIN ({ISSUE_COUNT}) USING (batch_hour) LEFT JOIN ({STAGE_DURATIONS}) USING (batch_hour)
"""

TRANSFORM_AND_VALIDATE = f"""
WITH {transformed()}
SELECT * EXCLUDE (description) FROM ({all_checks_sql("transformed", TRANSFORMED)})
"""

"""Reference DuckDB SQL for the monitoring queries."""

from dewline.queries.common_sql import FILE_PATH, count_if, seconds_between
from dewline.queries.quality_sql import STAGED_ISSUES
from dewline.schemas import STAGES

_DURATION = seconds_between("start_ts", "end_ts")

HOUR_FILE_STATUS = f"""
WITH named AS (
    SELECT *, try_strptime(substr(file_path, 15, 13), '%Y-%m-%d/%H') AS batch_hour FROM bucket_listing WHERE is_file
),
files AS (SELECT batch_hour, modified_at, is_file FROM named WHERE file_path = {FILE_PATH}),
every_hour AS (
    SELECT unnest(generate_series(min(batch_hour), max(batch_hour), INTERVAL 1 HOUR)) AS batch_hour FROM files
),
known AS (
    SELECT batch_hour, {FILE_PATH} AS file_path, modified_at, is_file,
           (SELECT count(*) FROM processed_ledger l WHERE l.file_path = {FILE_PATH}) AS ledger_entries,
           (SELECT max(start_ts) FROM stage_times t
            WHERE t.batch_hour = h.batch_hour AND stage = 'ingest_raw_data') AS ingested_at
    FROM every_hour h LEFT JOIN files USING (batch_hour)
)
SELECT * EXCLUDE (is_file),
       CASE WHEN is_file IS NULL THEN 'missing' WHEN ledger_entries = 0 THEN 'pending'
            WHEN modified_at > ingested_at THEN 'rewritten' ELSE 'processed' END AS status
FROM known
"""

BATCH_PREVIEW = """
SELECT batch_hour,
       (row_number() OVER (PARTITION BY batch_hour ORDER BY device_id NULLS LAST, event_ts NULLS LAST, row_id))::INT
           AS sort_position,
       row_id, device_id, event_ts, calibrated_temperature, calibrated_humidity, anomaly_flag
FROM staged_batches
QUALIFY sort_position <= 5
"""

BATCH_SUMMARY = f"""
SELECT batch_hour, count(*) AS records_processed, {count_if("anomaly_flag")} AS anomalies_detected
FROM staged_batches
GROUP BY batch_hour
"""

ISSUE_COUNT = f"""
SELECT batch_hour, count(issue_type) AS validation_issues
FROM (SELECT DISTINCT batch_hour FROM staged_batches) LEFT JOIN ({STAGED_ISSUES}) USING (batch_hour)
GROUP BY batch_hour
"""

STAGE_DURATIONS = f"""
SELECT batch_hour,
       {", ".join(f"max({_DURATION}) FILTER (WHERE stage = '{stage}') AS {stage}_duration_sec" for stage in STAGES)}
FROM (SELECT * FROM stage_times QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_hour, stage))
GROUP BY batch_hour
"""

STAGE_DURATION_TRENDS = f"""
WITH days AS (
    SELECT batch_hour::DATE AS run_date, stage, count(*) AS tries, {count_if("attempt > 1")} AS retries,
           {count_if("end_ts IS NULL")} AS unfinished,
           list({_DURATION} ORDER BY {_DURATION}) FILTER (WHERE end_ts >= start_ts) AS durations
    FROM stage_times
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), list_avg(durations) AS avg_sec, durations[(len(durations) + 1) // 2] AS median_sec,
       durations[(95 * len(durations) + 99) // 100] AS p95_sec, durations[-1] AS max_sec
FROM days
"""

LATEST_LOAD = "SELECT * FROM load_log ORDER BY committed_at DESC, load_id DESC LIMIT 1"

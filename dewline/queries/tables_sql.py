"""DuckDB SQL equivalents of the table queries, except the two that report file counts, which SQL cannot derive."""

from dewline.queries.common_sql import (
    HAS_KEY,
    PENDING,
    READINGS,
    TABLE_COLUMNS,
    is_anomalous,
    count_if,
    finite,
    loaded,
    not_nan,
)

_TEMPERATURE = "calibrated_temperature"
_HUMIDITY = "calibrated_humidity"
_WITHOUT_NAN = (
    f"{not_nan(_TEMPERATURE)} AS {_TEMPERATURE}, {not_nan(_HUMIDITY)} AS {_HUMIDITY}"
)
_LOADED = loaded("staged_batches")

DELETE_BY_KEY = "SELECT * FROM stored_telemetry ANTI JOIN staged_batches USING (device_id, event_ts)"

INSERT_BY_NAME = (
    "SELECT * FROM stored_telemetry UNION ALL BY NAME SELECT * FROM staged_batches"
)

STORAGE_TYPES = """
SELECT * REPLACE (
    battery_pct::BIGINT AS battery_pct, signal_db::DOUBLE AS signal_db, installed_on::VARCHAR AS installed_on,
    supply_volts::VARCHAR AS supply_volts, to_json(fault_codes)::VARCHAR AS fault_codes,
    to_json(firmware)::VARCHAR AS firmware)
FROM logger_readings
"""

UPSERT_CHANGE_PREVIEW = f"""
WITH {_LOADED},
sides AS (
    SELECT device_id, event_ts, batch_hour, count(*) AS row_count, list_sort(list(DISTINCT device_type)) AS types,
           list_sort(list(row(device_type, {not_nan(_TEMPERATURE)}, {not_nan(_HUMIDITY)}, anomaly_flag))) AS contents
    FROM (SELECT * FROM surviving UNION ALL BY NAME SELECT * FROM stored_telemetry)
    WHERE {HAS_KEY}
    GROUP BY ALL
)
SELECT device_id, event_ts, i.batch_hour, i.row_count AS incoming_rows, coalesce(s.row_count, 0) AS stored_rows,
       CASE WHEN s.row_count IS NULL THEN 'insert' WHEN i.types IS DISTINCT FROM s.types THEN 'move'
            WHEN i.contents IS NOT DISTINCT FROM s.contents THEN 'unchanged' ELSE 'update' END AS change_type
FROM (SELECT * FROM sides WHERE batch_hour IS NOT NULL) i
LEFT JOIN (SELECT * FROM sides WHERE batch_hour IS NULL) s USING (device_id, event_ts)
"""

MERGE_UPSERT = f"""
WITH {_LOADED},
matched AS (
    SELECT *, (SELECT count(*) FROM surviving n WHERE n.device_id = s.device_id AND n.event_ts = s.event_ts) AS offers
    FROM stored_telemetry s
)
SELECT {TABLE_COLUMNS}, CASE WHEN offers = 0 THEN 'kept' ELSE 'conflict' END AS merge_action
FROM matched WHERE offers <> 1
UNION ALL
SELECT {TABLE_COLUMNS}, 'updated'
FROM surviving JOIN (SELECT device_id, event_ts FROM matched WHERE offers = 1) USING (device_id, event_ts)
UNION ALL
SELECT {TABLE_COLUMNS}, 'inserted' FROM surviving ANTI JOIN stored_telemetry USING (device_id, event_ts)
"""

EVOLVE_SCHEMA_LOAD = f"""
WITH batch AS (SELECT * REPLACE (device_id::VARCHAR AS device_id) FROM ({STORAGE_TYPES}))
SELECT device_id, event_ts, device_type, {_TEMPERATURE}, {_HUMIDITY}, anomaly_flag
FROM stored_telemetry ANTI JOIN batch USING (device_id, event_ts)
UNION ALL BY NAME
SELECT * FROM batch
"""

DEDUPLICATE_TABLE = f"""
SELECT *, count(*) OVER copies - 1 AS rows_removed
FROM (SELECT device_id, event_ts, device_type, {_WITHOUT_NAN}, anomaly_flag, ingestion_ts FROM stored_telemetry)
WHERE {HAS_KEY}
WINDOW copies AS (PARTITION BY device_id, event_ts)
QUALIFY row_number() OVER (copies ORDER BY ingestion_ts DESC, {_TEMPERATURE} DESC NULLS LAST,
                           {_HUMIDITY} DESC NULLS LAST, device_type DESC NULLS LAST, anomaly_flag DESC) = 1
"""

REFRESH_MEANS_WITH_HISTORY = f"""
WITH {_LOADED}
SELECT *, {not_nan(f"avg({_TEMPERATURE}) OVER same_day")} AS day_avg_temp,
       {not_nan(f"avg({_HUMIDITY}) OVER same_day")} AS day_avg_humid,
       avg({finite(_TEMPERATURE)}) OVER last_seven AS rolling_7d_temp,
       avg({finite(_HUMIDITY)}) OVER last_seven AS rolling_7d_humid
FROM (SELECT device_id, event_ts, {_WITHOUT_NAN} FROM loaded WHERE {HAS_KEY})
WINDOW same_day AS (PARTITION BY device_id, event_ts::DATE),
       last_seven AS (PARTITION BY device_id ORDER BY event_ts, {_TEMPERATURE} NULLS LAST, {_HUMIDITY} NULLS LAST
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

REFLAG_STORED_TABLE = f"""
SELECT device_id, event_ts, device_type, {_TEMPERATURE}, {_HUMIDITY}, ingestion_ts,
       anomaly_flag AS old_flag, NOT anomaly_flag AS new_flag
FROM stored_telemetry
WHERE anomaly_flag <> {is_anomalous()}
"""

INCREMENTAL_DAILY_ROLLUP = f"""
WITH {_LOADED}
SELECT device_id, event_ts::DATE AS event_date, count(*) AS readings, {count_if("anomaly_flag")} AS anomalies,
       count(DISTINCT hour(event_ts))::INT AS hours_covered,
       min(t) AS min_temp, avg(t) AS avg_temp, max(t) AS max_temp,
       min(h) AS min_humid, avg(h) AS avg_humid, max(h) AS max_humid
FROM (SELECT *, {finite(_TEMPERATURE)} AS t, {finite(_HUMIDITY)} AS h FROM loaded WHERE {HAS_KEY})
GROUP BY 1, 2
"""

EXPIRE_OLD_LOADS = """
SELECT *, committed_at < TIMESTAMP '2025-01-01' AND recency > 5 AS expired
FROM (SELECT *, row_number() OVER (ORDER BY committed_at DESC, load_id DESC) AS recency FROM load_log)
"""

UNUSED_TABLE_FOLDERS = f"""
WITH commits AS ({EXPIRE_OLD_LOADS}),
spans AS (
    SELECT folder_path, action, recency AS made_by,
           lead(recency, 1, 0) OVER (PARTITION BY folder_path ORDER BY recency DESC, entry_id) AS ended_by
    FROM commit_folders JOIN commits USING (load_id) WHERE action IN ('add', 'remove')
),
needs AS (
    SELECT folder_path, bool_and(expired) AS all_expired
    FROM spans JOIN commits ON recency <= made_by AND recency > ended_by WHERE action = 'add' GROUP BY ALL
),
folders AS (
    SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder_path, count(*) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(modified_at) AS last_modified
    FROM table_files WHERE starts_with(file_path, 'data/') GROUP BY ALL
)
SELECT folder_path, CASE WHEN all_expired THEN 'expired' ELSE 'orphan' END AS reason,
       file_count, total_bytes, last_modified
FROM folders LEFT JOIN needs USING (folder_path) WHERE all_expired IS NOT false
"""

RECONCILE_RAW_TO_TABLE = f"""
WITH {READINGS}, {PENDING},
traced AS (
    SELECT *, {HAS_KEY} AS keyed, keyed AND NOT EXISTS (
        SELECT * FROM stored_telemetry s WHERE s.device_id = p.device_id AND s.event_ts = p.event_ts) AS missing
    FROM parsed p
)
SELECT batch_hour, count(*) AS raw_rows, {count_if("NOT keyed")} AS unkeyed_rows,
       count(DISTINCT (device_id, event_ts)) FILTER (keyed) AS raw_keys,
       count(DISTINCT (device_id, event_ts)) FILTER (missing) AS missing_keys, {count_if("missing")} AS missing_rows,
       CASE WHEN batch_hour IN (SELECT batch_hour FROM pending) THEN 'pending'
            WHEN missing_keys > 0 THEN 'lost' ELSE 'complete' END AS status
FROM traced GROUP BY batch_hour
"""

# Expected output of the two partition reports, excluding file counts.
PARTITION_CONTENTS = f"""
SELECT event_date, device_type, count(*) AS row_count, count(DISTINCT row({TABLE_COLUMNS})) AS distinct_rows,
       {count_if("anomaly_flag")} AS anomalies, count(DISTINCT device_id) AS devices,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT * REPLACE (nullif(device_type, '') AS device_type) FROM stored_telemetry)
GROUP BY ALL
"""

"""Reference DuckDB SQL for the file and ledger queries."""

from dewline.queries.common_sql import CONFIG, CONFIG_PATH, FILE_PATH, PENDING, not_nan

_CONFIG_COLUMNS = f"""
line_id, device_id, device_type, {not_nan("cal_scale")} AS cal_scale, {not_nan("cal_offset")} AS cal_offset,
calibration_date
"""

SCAN_HOUR = "SELECT * FROM telemetry_raw WHERE batch_hour = (SELECT max(batch_hour) FROM telemetry_raw)"

BACKFILL_HOURS = (
    f"WITH {PENDING} SELECT * FROM telemetry_raw SEMI JOIN pending USING (batch_hour)"
)

LATEST_CONFIG = """
SELECT file_path, modified_at
FROM bucket_listing
WHERE is_file AND starts_with(file_path, 'raw/config/') AND ends_with(file_path, '.csv')
ORDER BY file_path DESC
LIMIT 1
"""

SCAN_CONFIG = f"WITH {CONFIG} SELECT {_CONFIG_COLUMNS} FROM newest"

PARQUET_ROUNDTRIP = "SELECT * FROM telemetry_raw"

CONFIG_CSV_SINK = f"SELECT {_CONFIG_COLUMNS} FROM device_config"

INGEST_COUNTS = f"""
SELECT {FILE_PATH} AS file_path, count(*) AS row_count FROM telemetry_raw GROUP BY batch_hour
UNION ALL
SELECT {CONFIG_PATH}, count(*) FROM device_config GROUP BY snapshot_date
"""

SKIP_PROCESSED = f"WITH {PENDING} SELECT * FROM pending"

MARK_PROCESSED = f"WITH {PENDING} SELECT file_path FROM processed_ledger UNION ALL SELECT file_path FROM pending"

"""Reference DuckDB SQL for the config queries."""

from dewline.queries.common_sql import (
    CONFIG,
    DECIMAL_PATTERN,
    is_anomalous,
    count_if,
    finite,
    not_nan,
)
from dewline.schemas import CONFIG_HEADER

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_UNQUOTED = """nullif(CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')"""

# All config lines with NaN replaced by NULL, a snapshot number, and a flag for each device's last line per snapshot.
_LINES = f"""
lines AS (
    SELECT * REPLACE ({not_nan("cal_scale")} AS cal_scale, {not_nan("cal_offset")} AS cal_offset),
           dense_rank() OVER (ORDER BY snapshot_date) AS snapshot_no,
           device_id IS NOT NULL AND line_id = max(line_id) OVER (PARTITION BY snapshot_date, device_id) AS is_last
    FROM device_config
)"""

READ_CONFIG_CSV = f"""
WITH unmarked AS (
    SELECT *, CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN substr(line_text, 2)
                   ELSE line_text END AS line
    FROM config_csv_lines
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD}))*')
                   THEN [{_UNQUOTED} FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] END AS fields
    FROM unmarked
),
checked AS (
    SELECT l.*, h.fields AS header, coalesce(len(l.fields) > len(h.fields), true) AS is_malformed
    FROM split l LEFT JOIN split h ON h.file_path = l.file_path AND h.line_no = 1
    WHERE l.line_no <> 1 AND l.line_text <> ''
),
bound AS (
    SELECT *, {", ".join(
        f"CASE WHEN NOT is_malformed THEN fields[list_position(header, '{name}')] END AS {name}_text"
        for name in CONFIG_HEADER
    )}
    FROM checked
)
SELECT file_path, line_no, device_id_text AS device_id, device_type_text AS device_type,
       CASE WHEN regexp_full_match(scale_text, ' *{DECIMAL_PATTERN} *') THEN TRY_CAST(scale_text AS DOUBLE) END AS cal_scale,
       CASE WHEN regexp_full_match(offset_text, ' *{DECIMAL_PATTERN} *') THEN TRY_CAST(offset_text AS DOUBLE) END AS cal_offset,
       CASE WHEN regexp_full_match(calibration_date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND calibration_date_text NOT LIKE '0000%'
            THEN TRY_CAST(calibration_date_text AS DATE) END AS calibration_date,
       is_malformed
FROM bound
"""

CONFIG_CHANGE_HISTORY = f"""
WITH {_LINES},
islands AS (
    SELECT *, snapshot_no - row_number() OVER (
               PARTITION BY device_id, device_type, cal_scale, cal_offset, calibration_date
               ORDER BY snapshot_no) AS island
    FROM lines
    WHERE is_last
),
versions AS (
    SELECT device_id, device_type, cal_scale, cal_offset, calibration_date, island,
           min(snapshot_date) AS valid_from, max(snapshot_date) AS last_listed
    FROM islands
    GROUP BY ALL
)
SELECT device_id, valid_from, (SELECT min(snapshot_date) FROM lines WHERE snapshot_date > last_listed) AS valid_to,
       (row_number() OVER (PARTITION BY device_id ORDER BY valid_from))::INT AS version_no,
       device_type, cal_scale, cal_offset, calibration_date
FROM versions
"""

CONFIG_SNAPSHOT_AUDIT = f"""
WITH {_LINES},
snapshots AS (
    SELECT snapshot_date, snapshot_no AS n, count(*) AS line_count, {count_if("device_id IS NULL")} AS null_ids,
           {count_if("cal_scale IS NULL OR cal_offset IS NULL")} AS missing_coefficients
    FROM lines
    GROUP BY ALL
),
listed AS (
    SELECT snapshot_no, device_id, count(*) AS copies,
           count(DISTINCT row(device_type, cal_scale, cal_offset, calibration_date)) AS variants
    FROM lines
    WHERE device_id IS NOT NULL
    GROUP BY ALL
),
added AS (SELECT snapshot_no, device_id FROM listed EXCEPT SELECT snapshot_no + 1, device_id FROM listed),
dropped AS (
    SELECT snapshot_no + 1 AS snapshot_no, device_id FROM listed EXCEPT SELECT snapshot_no, device_id FROM listed
)
SELECT * EXCLUDE (n),
       (SELECT count(*) FROM listed WHERE snapshot_no = n) AS devices,
       (SELECT count(*) FROM listed WHERE snapshot_no = n AND copies > 1) AS repeated_devices,
       (SELECT count(*) FROM listed WHERE snapshot_no = n AND variants > 1) AS conflicting_devices,
       (SELECT count(*) FROM added WHERE snapshot_no = n) AS added_devices,
       (SELECT count(*) FROM dropped WHERE snapshot_no = n) AS dropped_devices
FROM snapshots
"""

DEVICE_CONFIG_COVERAGE = f"""
WITH {CONFIG},
reporting AS (
    SELECT device_id, count(*) AS sent, min(batch_hour) AS first_batch, max(batch_hour) AS last_batch
    FROM telemetry_raw
    GROUP BY device_id
),
configured AS (SELECT device_id, count(*) AS lines FROM newest GROUP BY device_id)
SELECT device_id, coalesce(sent, 0) AS readings, coalesce(lines, 0) AS config_lines, first_batch, last_batch,
       CASE WHEN lines IS NULL THEN 'unconfigured' WHEN sent IS NULL THEN 'silent'
            WHEN lines > 1 THEN 'ambiguous' ELSE 'ok' END AS status
FROM reporting FULL JOIN configured USING (device_id)
WHERE device_id IS NOT NULL
"""

RECALIBRATION_IMPACT = f"""
WITH {_LINES},
both_ways AS (
    SELECT device_id,
           temperature * o.cal_scale + o.cal_offset AS old_t, humidity * o.cal_scale + o.cal_offset AS old_h,
           temperature * n.cal_scale + n.cal_offset AS new_t, humidity * n.cal_scale + n.cal_offset AS new_h
    FROM telemetry_raw JOIN lines n USING (device_id) JOIN lines o USING (device_id)
    WHERE n.is_last AND o.is_last AND n.snapshot_no = (SELECT max(snapshot_no) FROM lines)
      AND o.snapshot_no = n.snapshot_no - 1
      AND (o.cal_scale IS DISTINCT FROM n.cal_scale OR o.cal_offset IS DISTINCT FROM n.cal_offset)
),
flags AS (
    SELECT *, {is_anomalous("old_t", "old_h")} AS old_flag, {is_anomalous("new_t", "new_h")} AS new_flag FROM both_ways
)
SELECT device_id, count(*) AS readings,
       {count_if("old_flag")} AS flagged_before, {count_if("new_flag")} AS flagged_after,
       {count_if("new_flag AND NOT old_flag")} AS newly_flagged, {count_if("old_flag AND NOT new_flag")} AS cleared,
       avg({finite("new_t")} - {finite("old_t")}) AS avg_temp_shift,
       avg({finite("new_h")} - {finite("old_h")}) AS avg_humid_shift
FROM flags
GROUP BY device_id
"""

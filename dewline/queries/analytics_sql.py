"""Reference DuckDB SQL for the fleet and time-series queries."""

from dewline.queries.common_sql import (
    HAS_KEY,
    READINGS,
    unpivot_measures,
    count_if,
    finite,
    not_nan,
    seconds_between,
)

_TEMPERATURE = "calibrated_temperature"
_HUMIDITY = "calibrated_humidity"

HOURLY_TEMPERATURES = f"""
SELECT device_id, date_trunc('hour', event_ts) AS hour_start, avg({_TEMPERATURE}) AS avg_temp
FROM stored_telemetry
WHERE {HAS_KEY} AND {_TEMPERATURE} BETWEEN -60 AND 80
GROUP BY ALL
"""

_LATEST_READINGS = f"""{READINGS},
latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY batch_hour DESC, reading_id DESC) = 1
)"""

HOUR_OF_DAY_PROFILE = f"""
SELECT device_id, hour(event_ts)::INT AS event_hour, count(*) AS readings, count(DISTINCT event_ts::DATE) AS days_seen,
       avg(anomaly_flag::INT) AS anomaly_share,
       avg({finite(_TEMPERATURE)}) AS avg_temp, avg({finite(_HUMIDITY)}) AS avg_humid
FROM stored_telemetry
WHERE {HAS_KEY}
GROUP BY 1, 2
"""

FLEET_ANOMALY_ROLLUP = f"""
SELECT CASE grouping(event_date, device_type) WHEN 0 THEN 'date_type' WHEN 1 THEN 'date' WHEN 2 THEN 'type'
            ELSE 'all' END AS grain,
       event_date, device_type, count(*) AS readings, count(DISTINCT device_id) AS devices,
       {count_if("anomaly_flag")} AS anomalies, avg(anomaly_flag::INT) AS anomaly_rate,
       {count_if(f"{not_nan(_TEMPERATURE)} > 45")} AS hot, {count_if(f"{_TEMPERATURE} < -5")} AS cold,
       {count_if(f"{_HUMIDITY} < 10")} AS dry
FROM stored_telemetry
GROUP BY CUBE (event_date, device_type)
HAVING count(*) > 0
"""

TOP_ANOMALOUS_DEVICES = f"""
WITH devices AS (
    SELECT event_date, device_type, device_id, {count_if("anomaly_flag")} AS anomalies, count(*) AS readings
    FROM stored_telemetry
    WHERE device_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, device_type,
       (row_number() OVER (PARTITION BY event_date, device_type ORDER BY anomalies DESC, readings, device_id))::INT
           AS place,
       device_id, anomalies, readings
FROM devices
WHERE anomalies > 0
QUALIFY place <= 10
"""

THRESHOLD_SWEEP = f"""
WITH tried AS (
    SELECT *, 'hot' AS rule_name, {not_nan(_TEMPERATURE)} AS value, unnest(range(35, 56))::INT AS threshold
    FROM stored_telemetry
    UNION ALL SELECT *, 'cold', {not_nan(_TEMPERATURE)}, unnest(range(-15, 6))::INT FROM stored_telemetry
    UNION ALL SELECT *, 'dry', {not_nan(_HUMIDITY)}, unnest(range(0, 21))::INT FROM stored_telemetry
),
tested AS (SELECT *, CASE WHEN rule_name = 'hot' THEN value > threshold ELSE value < threshold END AS trips FROM tried)
SELECT device_type, rule_name, threshold, count(value) AS measured, {count_if("trips")} AS flagged,
       count(DISTINCT device_id) FILTER (WHERE trips) AS flagged_devices, avg(trips::INT) AS flagged_share
FROM tested
GROUP BY ALL
"""

ROLLING_SEVEN_DAY_MEANS = f"""
SELECT DISTINCT ON (device_id, event_ts) device_id, event_ts, count(*) OVER past_week AS window_rows,
       avg({finite(_TEMPERATURE)}) OVER past_week AS mean_7d_temp,
       avg({finite(_HUMIDITY)}) OVER past_week AS mean_7d_humid
FROM stored_telemetry
WHERE {HAS_KEY}
WINDOW past_week AS (PARTITION BY device_id ORDER BY event_ts RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW)
"""

RESAMPLE_HOURLY = f"""
WITH observed AS (
    SELECT device_id, measure, date_trunc('hour', event_ts) AS hour_start,
           avg(value) AS hour_value, count(*) AS readings
    FROM {unpivot_measures("stored_telemetry")}
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
),
neighbours AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER w) AS gap, lead(hour_value) OVER w AS next_value
    FROM observed
    WINDOW w AS (PARTITION BY device_id, measure ORDER BY hour_start)
)
SELECT *, false AS is_filled FROM observed
UNION ALL
SELECT device_id, measure, hour_start + to_hours(step), hour_value + (next_value - hour_value) * step / gap, 0, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM neighbours WHERE gap <= 6)
"""

EXPONENTIAL_SMOOTHING = f"""
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER w AS n, pow(0.5, date_diff('hour', lag(hour_start) OVER w, hour_start) / 6) AS weight
    FROM ({HOURLY_TEMPERATURES})
    WINDOW w AS (PARTITION BY device_id ORDER BY hour_start)
),
smoothed AS (
    SELECT device_id, n, hour_start, avg_temp, avg_temp AS smoothed_temp FROM numbered WHERE n = 1
    UNION ALL
    SELECT h.device_id, h.n, h.hour_start, h.avg_temp, weight * smoothed_temp + (1 - weight) * h.avg_temp
    FROM smoothed s JOIN numbered h ON h.device_id = s.device_id AND h.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
"""

LEVEL_SHIFT_ALARMS = f"""
WITH RECURSIVE hourly AS ({HOURLY_TEMPERATURES}),
changes AS (
    SELECT h.device_id, h.hour_start, h.avg_temp - y.avg_temp AS d,
           row_number() OVER (PARTITION BY h.device_id ORDER BY h.hour_start) AS n
    FROM hourly h JOIN hourly y ON y.device_id = h.device_id AND y.hour_start = h.hour_start - INTERVAL 24 HOUR
),
sums AS (
    SELECT device_id, n, hour_start, greatest(0, d - 1) AS up, greatest(0, -d - 1) AS down FROM changes WHERE n = 1
    UNION ALL
    SELECT c.device_id, c.n, c.hour_start,
           greatest(0, CASE WHEN greatest(up, down) > 10.000001 THEN 0 ELSE up END + d - 1),
           greatest(0, CASE WHEN greatest(up, down) > 10.000001 THEN 0 ELSE down END - d - 1)
    FROM sums s JOIN changes c ON c.device_id = s.device_id AND c.n = s.n + 1
)
SELECT device_id, hour_start, (row_number() OVER (PARTITION BY device_id ORDER BY n))::INT AS alarm_no,
       CASE WHEN up > 10.000001 THEN 'up' ELSE 'down' END AS direction, greatest(up, down) AS excess_sum
FROM sums
WHERE greatest(up, down) > 10.000001
"""

ANOMALY_EPISODES = f"""
WITH instants AS (
    SELECT device_id, event_ts, {count_if("anomaly_flag")} AS flagged,
           max({not_nan(_TEMPERATURE)}) FILTER (WHERE anomaly_flag) AS hottest,
           min({not_nan(_TEMPERATURE)}) FILTER (WHERE anomaly_flag) AS coldest,
           min({not_nan(_HUMIDITY)}) FILTER (WHERE anomaly_flag) AS driest
    FROM stored_telemetry
    WHERE {HAS_KEY}
    GROUP BY ALL
),
numbered AS (
    SELECT *, {count_if("flagged = 0")} OVER w AS calm_so_far, lead(event_ts) OVER w AS next_ts
    FROM instants
    WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, sum(flagged)::BIGINT AS flagged_rows,
       max(hottest) AS max_temp, min(coldest) AS min_temp, min(driest) AS min_humid,
       last(next_ts ORDER BY event_ts) AS recovered_ts
FROM numbered
WHERE flagged > 0
GROUP BY device_id, calm_so_far
"""

REPORTING_GAPS = f"""
WITH {READINGS},
intervals AS (
    SELECT device_id, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS gap_start, event_ts AS gap_end
    FROM (SELECT DISTINCT device_id, event_ts FROM keyed)
    QUALIFY gap_start IS NOT NULL
),
usual AS (
    SELECT device_id, list_sort(list(epoch_us(gap_end) - epoch_us(gap_start)))[(count(*) + 1) // 2] AS micros
    FROM intervals
    GROUP BY device_id
)
SELECT device_id, gap_start, gap_end, {seconds_between("gap_start", "gap_end")} AS gap_sec, micros / 1e6 AS usual_sec
FROM intervals JOIN usual USING (device_id)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > greatest(3600000000, 3 * micros)
"""

STUCK_SENSOR_RUNS = f"""
WITH {_LATEST_READINGS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, measure ORDER BY event_ts)
              - row_number() OVER (PARTITION BY device_id, measure, value ORDER BY event_ts) AS island
    FROM {unpivot_measures("latest", "temperature", "humidity")}
)
SELECT device_id, measure, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings,
       value AS stuck_value
FROM islands
GROUP BY device_id, measure, value, island
HAVING count(*) >= 5
"""

SUDDEN_JUMPS = f"""
WITH {_LATEST_READINGS}
SELECT reading_id, device_id, event_ts, lag(event_ts) OVER w AS previous_ts, temperature,
       lag(temperature) OVER w AS previous_temperature, temperature - lag(temperature) OVER w AS temp_change
FROM latest
WHERE isfinite(temperature)
WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)
QUALIFY abs(temp_change) > 15 AND event_ts <= previous_ts + INTERVAL 1 HOUR
"""

MIRRORED_DEVICE_GROUPS = f"""
WITH RECURSIVE {READINGS},
payloads AS (
    SELECT DISTINCT device_id, event_ts, temperature, humidity
    FROM keyed
    WHERE temperature BETWEEN -60 AND 80 AND humidity BETWEEN 0 AND 100
),
links AS (
    SELECT a.device_id, b.device_id AS partner
    FROM payloads a JOIN payloads b USING (event_ts, temperature, humidity)
    WHERE a.device_id <> b.device_id
    GROUP BY 1, 2
    HAVING count(*) >= 3
),
reachable AS (
    SELECT DISTINCT device_id, device_id AS other FROM links
    UNION
    SELECT r.device_id, l.partner FROM reachable r JOIN links l ON l.device_id = r.other
)
SELECT device_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.device_id = r.device_id) AS direct_links
FROM reachable r
GROUP BY device_id
"""

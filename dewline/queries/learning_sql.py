"""Reference DuckDB SQL for the model queries that have a unique correct result."""

from dewline.queries.common_sql import HAS_KEY, unpivot_measures, count_if, finite

_TEMPERATURE = "calibrated_temperature"
_HUMIDITY = "calibrated_humidity"

CLIPPED_DEVICE_BASELINES = f"""
WITH RECURSIVE passes AS (
    SELECT device_id, measure, list(value) AS remaining, count(*) AS total, 0 AS rounds
    FROM {unpivot_measures("stored_telemetry")}
    GROUP BY ALL
    UNION ALL
    SELECT device_id, measure, inliers, total, rounds + 1
    FROM (SELECT *, [v FOR v IN remaining IF abs(v - m) <= 3 * s + 1e-9] AS inliers
          FROM (SELECT *, list_avg(remaining) AS m, list_stddev_samp(remaining) AS s FROM passes))
    WHERE s IS NOT NULL AND len(inliers) < len(remaining)
)
SELECT device_id, measure, len(remaining) AS values_kept, total - len(remaining) AS values_dropped, rounds,
       list_avg(remaining) AS baseline_mean, list_stddev_samp(remaining) AS baseline_stddev
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id, measure)
"""

LEARN_ANOMALY_THRESHOLDS = f"""
WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY device_id, measure) AS center FROM {unpivot_measures("stored_telemetry")}
),
limits AS (
    SELECT device_id, measure, count(*) AS training_values, center, 1.4826 * median(abs(value - center)) AS spread,
           center - 3 * spread AS lower_limit, center + 3 * spread AS upper_limit
    FROM centred
    GROUP BY device_id, measure, center
    HAVING count(*) >= 24
)
SELECT l.*, count(value) AS scored_values, {count_if("value < lower_limit")} AS below_limit,
       {count_if("value > upper_limit")} AS above_limit
FROM limits l LEFT JOIN {unpivot_measures("staged_batches")} USING (device_id, measure)
GROUP BY ALL
"""

JOINT_OUTLIER_SCORES = f"""
WITH models AS (
    SELECT device_id, avg({_TEMPERATURE}) AS mean_t, avg({_HUMIDITY}) AS mean_h, stddev_samp({_TEMPERATURE}) AS sd_t,
           stddev_samp({_HUMIDITY}) AS sd_h, corr({_TEMPERATURE}, {_HUMIDITY}) AS r
    FROM stored_telemetry
    WHERE {_TEMPERATURE} BETWEEN -60 AND 80 AND {_HUMIDITY} BETWEEN 0 AND 100
    GROUP BY device_id
    HAVING count(*) >= 24 AND sd_t > 0.001 AND sd_h > 0.001 AND abs(r) < 0.9999
),
standardized AS (
    SELECT *, ({finite(_TEMPERATURE)} - mean_t) / sd_t AS a, ({finite(_HUMIDITY)} - mean_h) / sd_h AS b
    FROM staged_batches LEFT JOIN models USING (device_id)
)
SELECT row_id, device_id, (a * a - 2 * r * a * b + b * b) / (1 - r * r) AS score,
       coalesce(score > 13.8, false) AS is_outlier
FROM standardized
"""

SENSOR_DRIFT_TRENDS = f"""
WITH daily AS (
    SELECT device_id, event_ts::DATE AS taken_on, avg({_TEMPERATURE}) AS mean
    FROM stored_telemetry
    WHERE {HAS_KEY} AND {_TEMPERATURE} BETWEEN -60 AND 80
    GROUP BY ALL
),
fleet AS (SELECT taken_on, avg(mean) AS fleet_level, count(*) AS devices FROM daily GROUP BY taken_on),
points AS (
    SELECT device_id, min(taken_on) OVER (PARTITION BY device_id) AS first_date, taken_on - first_date AS x,
           mean - fleet_level AS y
    FROM daily JOIN fleet USING (taken_on)
    WHERE 2 * devices >= (SELECT max(devices) FROM fleet)
),
lines AS (
    SELECT device_id, first_date, count(*) AS days_used, regr_slope(y, x) AS drift_per_day,
           regr_intercept(y, x) AS start_deviation
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT l.*, sqrt(avg(pow(y - start_deviation - drift_per_day * x, 2))) AS rmse
FROM lines l JOIN points USING (device_id)
GROUP BY ALL
"""

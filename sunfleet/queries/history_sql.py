"""Reference SQL for the queries in `sunfleet.queries.history`."""

from sunfleet.queries.common_sql import (
    CALENDAR_COLUMNS_SQL,
    FEATURE_NAMES_SQL,
    FEATURE_VALUES_SQL,
    FEATURES,
    HISTORY_CTE,
    format_each,
)
from sunfleet.queries.ingest_sql import LIMITS_CTE, out_of_range_sql

QUALITY_STATUS_CTE = """
report AS (
    SELECT plant_id, count(*) AS n_rows,
           if(count(radiation) = 0, ['radiation'], [])
               || if(count(generation) = 0, ['generation'], []) AS missing_columns,
           count(*) - count(DISTINCT ts) AS duplicate_ts,
           count(*) FILTER (radiation < 0) AS radiation_low, count(*) FILTER (radiation > 5000) AS radiation_high,
           count(*) FILTER (temperature < -50) AS temperature_low,
           count(*) FILTER (temperature > 60) AS temperature_high,
           count(*) FILTER (humidity < 0) AS humidity_low, count(*) FILTER (humidity > 100) AS humidity_high,
           count(*) FILTER (generation < 0) AS generation_low,
           len(missing_columns) + duplicate_ts + radiation_low + radiation_high + temperature_low + temperature_high
               + humidity_low + humidity_high + generation_low = 0 AS passed
    FROM history GROUP BY plant_id),
verdicts AS (
    SELECT plant_id, n_rows, count(radiation + generation) AS n_usable,
           CASE WHEN NOT passed THEN 'failed_quality' WHEN n_usable < 10000 THEN 'too_small'
               ELSE 'eligible' END AS status
    FROM history JOIN report USING (plant_id) GROUP BY plant_id, n_rows, passed)"""

_CLEAN_CTE = f"""{HISTORY_CTE},
clean AS (
    SELECT row_id, plant_id, ts, generation, radiation,
           {format_each("coalesce({0}, avg({0}) OVER (PARTITION BY plant_id)) AS {0}", ["temperature", "humidity"])},
           {CALENDAR_COLUMNS_SQL}
    FROM history WHERE radiation IS NOT NULL)"""

SPLIT_CTE = f"""{_CLEAN_CTE},
split AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY ts, row_id) - 1 AS seq_no,
           count(*) OVER (PARTITION BY plant_id) AS n, n - ceil(n / 5)::BIGINT AS n_train,
           if(seq_no < n_train, 'train', 'test') AS split_name
    FROM clean WHERE generation IS NOT NULL)"""

_MIN_MAX_TEMPLATE = """({0} - min({0}) FILTER (split_name = 'train') OVER plant) / coalesce(nullif(
    max({0}) FILTER (split_name = 'train') OVER plant
        - min({0}) FILTER (split_name = 'train') OVER plant, 0), 1) AS {0}"""
SCALED_CTE = f"""{SPLIT_CTE},
scaled AS (
    SELECT row_id, plant_id, split_name, generation, {format_each(_MIN_MAX_TEMPLATE, FEATURES)}
    FROM split WHERE n_train > 0 WINDOW plant AS (PARTITION BY plant_id))"""

FOLDS_CTE = f"""{SPLIT_CTE},
folds AS (
    SELECT *, n_train // 6 AS m, n_train - (5 - fold_no) * m AS s, seq_no < s AS fits
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM split WHERE n_train >= 6)
    WHERE seq_no < s + m)"""

QUALITY_REPORT = f"WITH {HISTORY_CTE}, {QUALITY_STATUS_CTE} SELECT * FROM report"
ELIGIBILITY = f"WITH {HISTORY_CTE}, {QUALITY_STATUS_CTE} SELECT * FROM verdicts"
CLEAN_HOURS = f"WITH {_CLEAN_CTE} SELECT * FROM clean"
CHRONOLOGICAL_SPLIT = (
    f"WITH {SPLIT_CTE} SELECT row_id, plant_id, ts, seq_no, split_name FROM split"
)
SCALED_FEATURES = f"WITH {SCALED_CTE} SELECT * FROM scaled"

DUPLICATE_HOURS = f"""WITH {HISTORY_CTE}
SELECT plant_id, ts, count(*) - 1 AS n_extra,
       count(DISTINCT (generation, radiation, temperature, humidity)) AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM history GROUP BY plant_id, ts HAVING n_extra > 0"""

OUT_OF_RANGE_VALUES = f"""WITH {HISTORY_CTE}, {LIMITS_CTE}
SELECT row_id, column_name, plant_id, ts, issue, bad_value, limit_value FROM {out_of_range_sql("history")}"""

QUALITY_ISSUES = f"""WITH {HISTORY_CTE}, {QUALITY_STATUS_CTE}, {LIMITS_CTE}
SELECT plant_id, issue, column_name, count(*) AS n_rows, limit_value FROM {out_of_range_sql("history")} GROUP BY ALL
UNION ALL SELECT plant_id, 'duplicate_ts', 'ts', duplicate_ts, NULL FROM report WHERE duplicate_ts > 0
UNION ALL SELECT plant_id, 'missing_column', unnest(missing_columns), NULL, NULL FROM report"""

DAILY_SUMS = f"""WITH {HISTORY_CTE}
SELECT plant_id, calendar_day, count(ts) AS n_rows, coalesce(sum(generation), 0) AS generation_sum,
       coalesce(sum(radiation), 0) AS radiation_sum
FROM (SELECT plant_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS calendar_day
      FROM history GROUP BY plant_id)
LEFT JOIN (SELECT *, ts::DATE AS calendar_day FROM history) USING (plant_id, calendar_day)
GROUP BY ALL"""

SPLIT_TIMELINE = f"""WITH {SPLIT_CTE}
SELECT plant_id, split_name, count(*) AS n_rows, min(ts) AS start_ts, max(ts) AS end_ts,
       date_sub('day', start_ts, end_ts)::INT AS elapsed_days
FROM split GROUP BY plant_id, split_name"""

EXPANDING_FOLDS = f"""WITH {FOLDS_CTE}
SELECT plant_id, fold_no, s AS n_fit, m AS n_valid, max(ts) FILTER (fits) AS fit_end_ts,
       min(ts) FILTER (NOT fits) AS valid_start_ts, max(ts) AS valid_end_ts,
       sum(generation) FILTER (NOT fits) AS valid_generation
FROM folds GROUP BY ALL"""

TRAINING_MEAN_FILLS = f"""WITH {SPLIT_CTE}
SELECT row_id, plant_id, split_name, coalesce(temperature, t) AS temperature, coalesce(humidity, h) AS humidity,
       (raw.temperature IS NULL AND t IS NOT NULL)::INT + (raw.humidity IS NULL AND h IS NOT NULL)::INT AS n_filled
FROM (SELECT *, avg(temperature) FILTER (split_name = 'train') OVER (PARTITION BY plant_id) AS t,
             avg(humidity) FILTER (split_name = 'train') OVER (PARTITION BY plant_id) AS h
      FROM history JOIN (SELECT row_id, split_name FROM split) USING (row_id)) raw"""

SINE_AND_STANDARD_SCORE = f"""WITH {SPLIT_CTE}
SELECT row_id, plant_id, split_name, round(sin(2 * pi() * hour(ts) / 24), 12) + 0.0 AS hour_sin,
       (radiation - center) / spread AS radiation_z
FROM split LEFT JOIN (
    SELECT plant_id, avg(radiation) AS center, stddev_pop(radiation) AS spread
    FROM split WHERE split_name = 'train' GROUP BY plant_id HAVING min(radiation) < max(radiation)) USING (plant_id)"""

FEATURE_RANGES = f"""WITH {SPLIT_CTE}
SELECT plant_id, feature, min(value) AS lo, max(value) AS hi
FROM (SELECT plant_id, unnest({FEATURE_NAMES_SQL}) AS feature, unnest({FEATURE_VALUES_SQL}) AS value
      FROM split WHERE split_name = 'train')
GROUP BY ALL"""

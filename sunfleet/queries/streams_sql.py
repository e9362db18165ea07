"""Reference SQL for the final output of the `sunfleet.queries.streams` jobs, after all input is processed."""

from sunfleet.columns import STATION_MEASURES
from sunfleet.queries.common_sql import format_each
from sunfleet.queries.forecasts_sql import PAIRS_CTE
from sunfleet.queries.ingest_sql import (
    FILE_ISSUES,
    LIMITS_CTE,
    STATION_FILES_CTE,
    prepared_files_cte,
)
from sunfleet.queries.preparation_sql import CANDIDATES_CTE, READINGS_CTE
from sunfleet.queries.serving_sql import (
    MODELS_CTE,
    PREDICTIONS_CTE,
    REQUESTS_CTE,
    SCALERS_CTE,
)

_IMPUTE_STORED_MEAN_TEMPLATE = "coalesce({0}, (SELECT mean FROM scalers s WHERE s.plant_id = r.plant_id AND feature = '{0}')) AS {0}"

LIVE_PREDICTIONS = f"""WITH RECURSIVE {SCALERS_CTE}, {MODELS_CTE}, {REQUESTS_CTE},
inputs AS (SELECT * REPLACE ({format_each(_IMPUTE_STORED_MEAN_TEMPLATE, ["temperature", "humidity"])}) FROM scorable r), {PREDICTIONS_CTE}
SELECT row_id, plant_id, model_name, ts, predicted, actual FROM predictions"""

DAILY_WEATHER = f"""WITH {READINGS_CTE}
SELECT station_id, ts::DATE AS calendar_day, count(*) AS n_readings, coalesce(sum(radiation), 0) AS radiation_sum,
       coalesce(sum(precipitation), 0) AS precipitation_sum, avg(temperature) AS mean_temperature
FROM (SELECT DISTINCT * FROM readings) GROUP BY ALL"""

LATEST_WEATHER = f"""WITH {READINGS_CTE}
SELECT station_id, ts, reading_id, received_at, {", ".join(STATION_MEASURES)} FROM readings
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, reading_id DESC) = 1"""

LIVE_JOIN = f"""WITH {CANDIDATES_CTE}, {READINGS_CTE},
wanted AS MATERIALIZED (SELECT * FROM solar JOIN candidates USING (plant_id) WHERE station_rank = 0)
SELECT row_id, reading_id, plant_id, station_id, ts, generation, radiation, temperature, humidity
FROM wanted JOIN (SELECT DISTINCT * FROM readings) weather USING (station_id, ts)
WHERE abs(epoch(wanted.received_at) - epoch(weather.received_at)) <= 7 * 86400"""

STATION_YEARS = f"""WITH {STATION_FILES_CTE}
SELECT station_id, folder_year, file_path, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(radiation) AS radiation_sum
FROM file_readings GROUP BY ALL"""

HISTORY_FILE_OUTCOMES = rf"""WITH {prepared_files_cte("history_files")}, {LIMITS_CTE},
judged AS (
    SELECT file_path,
           CASE WHEN NOT regexp_full_match(file_path, '[^/]*_full\.csv') THEN 'ignored_path'
                WHEN octet_length(file_bytes) = 0 THEN 'empty' WHEN plant_id IS NULL THEN 'not_text'
                WHEN n > 0 THEN 'quarantined' ELSE 'accepted' END AS status,
           plant_id, if(plant_id IS NULL, NULL, coalesce(n, 0))::INT AS n_issues
    FROM history_files LEFT JOIN (SELECT file_path, file_path[:-10] AS plant_id FROM prepared_texts) USING (file_path)
    LEFT JOIN (SELECT plant_id, count(*) AS n FROM ({FILE_ISSUES}) GROUP BY ALL) USING (plant_id))
SELECT judged.*, if(judged.plant_id IS NULL, NULL, count(ts)) AS n_rows, max(line_no) AS last_line_no,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(generation) AS generation_sum
FROM judged LEFT JOIN delivered USING (plant_id) GROUP BY file_path, status, judged.plant_id, n_issues"""

DAILY_ERRORS = f"""WITH {PAIRS_CTE}
SELECT plant_id, model_name, ts::DATE AS calendar_day, count(*) AS n_pairs, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) ^ 2)) AS rmse
FROM pairs GROUP BY ALL"""

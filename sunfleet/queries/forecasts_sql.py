"""Reference SQL for the queries in `sunfleet.queries.forecasts`."""

from sunfleet.queries.common_sql import (
    HISTORY_CTE,
    format_each,
    metrics_sql,
    nan_to_null_sql,
)

PAIRS_CTE = f"""{HISTORY_CTE},
attached AS (
    SELECT plant_id, model_name, ts, forecast_id, forecast, generation AS actual
    FROM ({nan_to_null_sql("forecast_log", "forecast")}) LEFT JOIN history USING (plant_id, ts)
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, model_name, ts ORDER BY issued_at DESC, forecast_id DESC, row_id DESC) = 1),
pairs AS (SELECT * FROM attached WHERE forecast IS NOT NULL AND actual IS NOT NULL)"""

FORECASTS_WITH_ACTUALS = f"WITH {PAIRS_CTE} SELECT * FROM attached"

FORECAST_ACCURACY = f"""WITH {PAIRS_CTE}
SELECT plant_id, model_name, count(*) AS n_pairs, {metrics_sql("actual", "forecast")} FROM pairs GROUP BY ALL"""

_MODEL_COLUMNS = (
    "coalesce({0}.n_pairs, 0) AS {0}_n_pairs, {0}.mae AS {0}_mae, {0}.mse AS {0}_mse, {0}.rmse AS {0}_rmse,"
    " {0}.r2 AS {0}_r2"
)
WIDE_ACCURACY = f"""WITH accuracy AS ({FORECAST_ACCURACY})
SELECT plant_id, {format_each(_MODEL_COLUMNS, ["decision_tree", "random_forest"])}
FROM (FROM accuracy WHERE model_name = 'decision_tree') decision_tree
FULL JOIN (FROM accuracy WHERE model_name = 'random_forest') random_forest USING (plant_id)"""

CHART_SERIES = f"""WITH {PAIRS_CTE}
SELECT plant_id, model_name, ts, unnest(['predicted', 'actual']) AS series, unnest([forecast, actual]) AS mwh
FROM attached WHERE ts >= '2022-11-24' AND ts < '2022-12-01'"""

ERRORS_BY_HOUR = f"""WITH {PAIRS_CTE}
SELECT plant_id, model_name, hour(ts)::INT AS hour_of_day, count(*) AS n_pairs, avg(forecast) AS mean_forecast,
       avg(actual) AS mean_actual, avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ^ 2)) AS rmse
FROM pairs GROUP BY ALL"""

FLEET_DAILY_TOTALS = f"""WITH {PAIRS_CTE}
SELECT model_name, ts::DATE AS calendar_day, count(DISTINCT plant_id) AS n_plants, count(*) AS n_pairs,
       sum(forecast) AS forecast_sum, sum(actual) AS actual_sum, sum(abs(forecast - actual)) AS abs_error_sum
FROM pairs GROUP BY ALL"""

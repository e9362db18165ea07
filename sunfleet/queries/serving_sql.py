"""Reference SQL for `sunfleet.queries.serving`."""

from sunfleet.queries.common_sql import (
    CALENDAR_COLUMNS_SQL,
    FEATURE_NAMES_SQL,
    FEATURE_VALUES_SQL,
    HISTORY_CTE,
    format_each,
    metrics_sql,
    nan_to_null_sql,
)
from sunfleet.queries.history_sql import SPLIT_CTE
from sunfleet.queries.ingest_sql import PREPARED_FILES_CTE

SCALERS_CTE = """
scalers AS (
    SELECT plant_id, unnest(ranges, recursive := true)
    FROM (FROM stored_scalers
          QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY saved_at DESC, scaler_id DESC) = 1))"""

MODELS_CTE = """
models AS (
    SELECT plant_id, model_name, nodes FROM stored_models
    QUALIFY row_number() OVER (PARTITION BY plant_id, model_name ORDER BY saved_at DESC, model_id DESC) = 1
        AND len(nodes) > 0),
tree_nodes AS (SELECT plant_id, model_name, unnest(nodes, recursive := true) FROM models)"""

REQUESTS_CTE = f"""
requests AS (
    SELECT * REPLACE (coalesce(model_name, 'decision_tree') AS model_name)
    FROM ({nan_to_null_sql("scoring_rows", "generation", "radiation", "temperature", "humidity")})),
scorable AS (SELECT *, {CALENDAR_COLUMNS_SQL} FROM requests WHERE ts IS NOT NULL AND radiation IS NOT NULL)"""

_UNPIVOT_FEATURES = (
    f"unnest({FEATURE_NAMES_SQL}) AS feature, unnest({FEATURE_VALUES_SQL}) AS value"
)


def _impute_mean_sql(partition_keys: str) -> str:
    return format_each(
        f"coalesce({{0}}, avg({{0}}) OVER (PARTITION BY {partition_keys})) AS {{0}}",
        ["temperature", "humidity"],
    )


# Score each row of `inputs` by traversing every tree of its requested model.
PREDICTIONS_CTE = f"""
scaled_values AS (
    SELECT row_id, plant_id, model_name, map(list(feature), list((value - lo) / if(hi = lo, 1, hi - lo))) AS x
    FROM (SELECT row_id, plant_id, model_name, {_UNPIVOT_FEATURES} FROM inputs) JOIN scalers USING (plant_id, feature)
    GROUP BY ALL),
walk AS (
    SELECT row_id, x, n.* FROM scaled_values JOIN tree_nodes n USING (plant_id, model_name) WHERE node = 0
    UNION ALL
    SELECT row_id, x, n.* FROM walk w JOIN tree_nodes n
    ON n.plant_id = w.plant_id AND n.model_name = w.model_name AND n.tree = w.tree
        AND n.node = if(x[w.feature] <= w.threshold, w.left_node, w.right_node)),
predictions AS (
    SELECT row_id, plant_id, model_name, ts, avg(node_value) AS predicted, generation AS actual,
           count(*)::INT AS n_trees, min(node_value) AS lowest, max(node_value) AS highest
    FROM walk JOIN inputs USING (row_id, plant_id, model_name) WHERE feature IS NULL GROUP BY ALL)"""

PREDICTED_GENERATION = f"""WITH RECURSIVE {SCALERS_CTE}, {MODELS_CTE}, {REQUESTS_CTE},
inputs AS (SELECT * REPLACE ({_impute_mean_sql("batch_id, plant_id")}) FROM scorable), {PREDICTIONS_CTE}
SELECT row_id, plant_id, model_name, ts, predicted, actual FROM predictions"""

FOREST_SPREAD = f"""WITH RECURSIVE {SCALERS_CTE}, {MODELS_CTE}, {REQUESTS_CTE},
inputs AS (SELECT * REPLACE ({_impute_mean_sql("batch_id, plant_id")}, 'random_forest' AS model_name) FROM scorable),
{PREDICTIONS_CTE}
SELECT row_id, plant_id, n_trees, predicted, lowest, highest FROM predictions"""

PREDICTED_FILE_LINES = f"""WITH RECURSIVE {SCALERS_CTE}, {MODELS_CTE}, {PREPARED_FILES_CTE},
inputs AS (SELECT * REPLACE ({_impute_mean_sql("plant_id")}), line_no AS row_id, 'decision_tree' AS model_name, {CALENDAR_COLUMNS_SQL}
           FROM delivered WHERE radiation IS NOT NULL), {PREDICTIONS_CTE}
SELECT plant_id, row_id AS line_no, ts, predicted, actual FROM predictions"""

SHORT_PERIODS = f"""WITH RECURSIVE {SCALERS_CTE}, {MODELS_CTE}, {HISTORY_CTE},
inputs AS (
    FROM (SELECT * REPLACE ({_impute_mean_sql("plant_id")}), 'decision_tree' AS model_name, {CALENDAR_COLUMNS_SQL}
          FROM history WHERE radiation IS NOT NULL)
    WHERE generation IS NOT NULL), {PREDICTIONS_CTE},
short AS (
    SELECT plant_id, ts::DATE AS day, count(*) AS n, sum(predicted) AS expected, sum(actual) AS metered
    FROM predictions GROUP BY ALL HAVING 0.8 * expected - metered > 1e-6),
starts AS (FROM short ANTI JOIN (SELECT plant_id, day + 1 AS day FROM short) USING (plant_id, day))
SELECT short.plant_id, starts.day AS first_day, max(short.day) AS last_day, count(*)::INT AS n_days,
       sum(short.n)::BIGINT AS n_rows, sum(short.expected) AS expected_mwh, sum(short.metered) AS metered_mwh,
       expected_mwh - metered_mwh AS lost_mwh
FROM short ASOF JOIN starts ON short.plant_id = starts.plant_id AND short.day >= starts.day
GROUP BY short.plant_id, starts.day"""

_SCORES_CTE = f"""RECURSIVE {SCALERS_CTE}, {MODELS_CTE}, {SPLIT_CTE},
inputs AS (SELECT * EXCLUDE (nodes) FROM split JOIN models USING (plant_id) WHERE n >= 10000 AND split_name = 'test'),
{PREDICTIONS_CTE},
scores AS (SELECT plant_id, model_name, count(*) AS n_test, {metrics_sql("actual", "predicted")}
      FROM predictions GROUP BY ALL)"""

STORED_MODEL_SCORES = f"WITH {_SCORES_CTE} SELECT * FROM scores"

HOLDOUT_PREDICTIONS = f"WITH {_SCORES_CTE} SELECT row_id, plant_id, model_name, ts, predicted, actual FROM predictions"

_MODEL_COLUMNS = (
    "{0}.mae AS {0}_mae, {0}.mse AS {0}_mse, {0}.rmse AS {0}_rmse, {0}.r2 AS {0}_r2"
)
WIDE_SCORES = f"""WITH {_SCORES_CTE}
SELECT plant_id, n_test, {format_each(_MODEL_COLUMNS, ["decision_tree", "random_forest"])}
FROM (FROM scores WHERE model_name = 'decision_tree') decision_tree
FULL JOIN (FROM scores WHERE model_name = 'random_forest') random_forest USING (plant_id, n_test)"""

MODEL_RANKING = f"""WITH {_SCORES_CTE}
SELECT plant_id, metric, model_name, metric_value,
       (row_number() OVER (contest ORDER BY round(metric_value, 9) * if(metric = 'r2', -1, 1), model_name))::INT
           AS model_rank,
       (count(*) OVER contest)::INT AS n_models
FROM (UNPIVOT scores ON mae, mse, rmse, r2 INTO NAME metric VALUE metric_value)
WINDOW contest AS (PARTITION BY plant_id, metric)"""

PLANT_READINESS = f"""WITH {SCALERS_CTE}, {MODELS_CTE}
SELECT plant_id, plant_id IN (SELECT plant_id FROM scalers) AS has_scaler, coalesce(names, []) AS model_names,
       CASE WHEN plant_id NOT IN (SELECT plant_id FROM scalers) THEN 'no_scaler'
            WHEN names IS NULL THEN 'no_model' ELSE 'ready' END AS status
FROM (SELECT DISTINCT plant_id FROM plant_hours)
LEFT JOIN (SELECT plant_id, list(model_name ORDER BY model_name) AS names FROM models GROUP BY ALL) USING (plant_id)"""

REQUEST_SPANS = f"""WITH {SCALERS_CTE}, {MODELS_CTE}, {REQUESTS_CTE}
SELECT plant_id, model_name,
       CASE WHEN NOT has_scaler THEN 'no_scaler' WHEN has_model IS NULL THEN 'no_model'
            WHEN n IS NULL THEN 'no_rows' ELSE 'scored' END AS status,
       n_requested, if(status = 'scored', n, 0) AS n_scored,
       if(status = 'scored', earliest, NULL) AS first_ts, if(status = 'scored', latest, NULL) AS last_ts
FROM (SELECT plant_id, model_name, plant_id IN (SELECT plant_id FROM scalers) AS has_scaler, count(*) AS n_requested
      FROM requests GROUP BY plant_id, model_name)
LEFT JOIN (SELECT plant_id, model_name, true AS has_model FROM models) USING (plant_id, model_name)
LEFT JOIN (SELECT plant_id, model_name, count(*) AS n, min(ts) AS earliest, max(ts) AS latest
      FROM scorable GROUP BY ALL)
    USING (plant_id, model_name)"""

RANGE_DRIFT = f"""WITH {SCALERS_CTE}, {REQUESTS_CTE}
SELECT plant_id, feature, count(value) AS n_values, count(*) FILTER (value < lo) AS n_below,
       count(*) FILTER (value > hi) AS n_above, (n_below + n_above) / nullif(n_values, 0) AS outside_share
FROM (SELECT plant_id, {_UNPIVOT_FEATURES} FROM scorable) JOIN scalers USING (plant_id, feature) GROUP BY plant_id, feature"""

_IMPORTANCES_CTE = f"""{MODELS_CTE},
splits AS (
    SELECT p.plant_id, p.model_name, p.tree, p.feature,
           p.weight * p.impurity - l.weight * l.impurity - r.weight * r.impurity AS decrease,
           sum(decrease) OVER (PARTITION BY p.plant_id, p.model_name, p.tree) AS tree_total
    FROM tree_nodes p
    JOIN tree_nodes l ON (l.plant_id, l.model_name, l.tree, l.node) = (p.plant_id, p.model_name, p.tree, p.left_node)
    JOIN tree_nodes r ON (r.plant_id, r.model_name, r.tree, r.node) = (p.plant_id, p.model_name, p.tree, p.right_node)
    QUALIFY tree_total > 0),
importances AS (
    SELECT plant_id, model_name, feature, coalesce(sum(decrease / tree_total / n_trees), 0) AS importance
    FROM (SELECT plant_id, model_name, unnest({FEATURE_NAMES_SQL}) AS feature FROM models)
    LEFT JOIN (SELECT *, count(DISTINCT tree) OVER (PARTITION BY plant_id, model_name) AS n_trees FROM splits)
        USING (plant_id, model_name, feature)
    GROUP BY ALL),
ranked AS (
    SELECT plant_id, model_name, (row_number() OVER best_first)::INT AS feature_rank, feature, importance,
           sum(importance) OVER best_first AS cumulative_importance
    FROM importances
    WINDOW best_first AS (PARTITION BY plant_id, model_name ORDER BY round(importance, 9) DESC, feature)),
kept AS (SELECT * FROM ranked WHERE feature_rank <= 8 AND round(importance, 9) >= 0.00001)"""

FEATURE_IMPORTANCES = f"WITH {_IMPORTANCES_CTE} SELECT * FROM importances"
TOP_FEATURES = f"WITH {_IMPORTANCES_CTE} SELECT * FROM ranked WHERE feature_rank <= 10"

FEATURE_SELECTIONS = f"""WITH {_IMPORTANCES_CTE}
SELECT plant_id, model_name, coalesce(list(feature ORDER BY feature_rank) FILTER (feature IS NOT NULL), []) AS selected,
       count(feature)::INT AS n_selected, coalesce(sum(importance), 0) AS kept_importance
FROM models LEFT JOIN kept USING (plant_id, model_name) GROUP BY ALL"""

SELECTED_VALUES = f"""WITH {_IMPORTANCES_CTE}, {REQUESTS_CTE}
SELECT row_id, feature_rank, plant_id, feature, value AS feature_value
FROM (SELECT row_id, plant_id, model_name, {_UNPIVOT_FEATURES} FROM scorable) JOIN kept USING (plant_id, model_name, feature)
WHERE value IS NOT NULL"""

STORE_CATALOG = """
SELECT plant_id, artifact_kind, model_name, plant_id || '_' || replace(lower(model_name), ' ', '_') AS artifact_name,
       count(*) OVER artifact AS n_saves, saved_at, coalesce(size > 0, false) AS loadable,
       if(loadable, list_unique([node.tree FOR node IN nodes]), NULL)::INT AS n_trees,
       if(loadable, len(nodes), NULL)::INT AS n_nodes
FROM (SELECT plant_id, 'model' AS artifact_kind, model_name, saved_at, model_id AS id, len(nodes) AS size, nodes
      FROM stored_models
      UNION ALL SELECT plant_id, 'scaler', 'processor', saved_at, scaler_id, len(ranges), NULL FROM stored_scalers)
WINDOW artifact AS (PARTITION BY plant_id, artifact_kind, model_name)
QUALIFY row_number() OVER (artifact ORDER BY saved_at DESC, id DESC) = 1"""

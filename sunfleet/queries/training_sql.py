"""Reference SQL for the `sunfleet.queries.training` queries that need no random sampling or numerical solvers."""

from sunfleet.queries.common_sql import (
    FEATURE_NAMES_SQL,
    FEATURE_VALUES_SQL,
    parse_number_sql,
)
from sunfleet.queries.history_sql import FOLDS_CTE, SCALED_CTE, QUALITY_STATUS_CTE
from sunfleet.queries.ingest_sql import prepared_files_cte
from sunfleet.sources.prepared_files import LONG_HEADERS, SHORT_HEADERS


def _best_splits_sql(table_name: str) -> str:
    """Build SQL for the best split per plant and node. `table_name` must have its features in the list column `x`."""
    return f"""
    SELECT * FROM (
        SELECT *, n_left * n_right / (n_left + n_right) * (left_mean - right_mean) ^ 2 AS gain
        FROM (SELECT plant_id, node_id, place, lead(value) OVER upward - value AS gap, value + gap / 2 AS threshold,
                     (sum(n) OVER upward)::BIGINT AS n_left, (sum(n) OVER beyond)::BIGINT AS n_right,
                     sum(total) OVER upward / n_left AS left_mean, sum(total) OVER beyond / n_right AS right_mean
              FROM (SELECT plant_id, node_id, place, value, count(*) AS n, sum(generation) AS total
                    FROM (SELECT *, unnest(x) AS value, generate_subscripts(x, 1) AS place FROM {table_name})
                    WHERE value IS NOT NULL GROUP BY ALL)
              WINDOW upward AS (PARTITION BY plant_id, node_id, place ORDER BY value),
                     beyond AS (upward ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
        SEMI JOIN (SELECT plant_id, node_id FROM {table_name} GROUP BY ALL HAVING min(generation) < max(generation))
            USING (plant_id, node_id)
        WHERE gap > 1e-7 QUALIFY gain >= (1 - 1e-9) * max(gain) OVER (PARTITION BY plant_id, node_id))
    QUALIFY row_number() OVER (PARTITION BY plant_id, node_id ORDER BY place, threshold) = 1"""


_ROOT_NODE_ROWS = f"SELECT plant_id, 1 AS node_id, generation, {FEATURE_VALUES_SQL} AS x FROM scaled WHERE split_name = 'train'"

BEST_FIRST_SPLITS = f"""WITH {SCALED_CTE}, roots AS ({_ROOT_NODE_ROWS})
SELECT plant_id, {FEATURE_NAMES_SQL}[place] AS feature, threshold, n_left, n_right, left_mean, right_mean, gain
FROM ({_best_splits_sql("roots")})"""

_TREE_LEVELS_CTE = "".join(
    f""",
splits_{depth} AS ({_best_splits_sql(f"rows_{depth}")}),
rows_{depth + 1} AS (SELECT plant_id, 2 * node_id + (x[place] > threshold)::INT AS node_id, generation, x
                     FROM rows_{depth} JOIN splits_{depth} USING (plant_id, node_id))"""
    for depth in range(5)
)

TREE_NODES = f"""WITH {SCALED_CTE}, {QUALITY_STATUS_CTE},
rows_0 AS ({_ROOT_NODE_ROWS} AND plant_id IN (SELECT plant_id FROM verdicts WHERE status = 'eligible')){_TREE_LEVELS_CTE}
SELECT plant_id, node_id, floor(log2(node_id))::INT AS depth, {FEATURE_NAMES_SQL}[place] AS feature, threshold,
       count(*) AS n_rows, avg(generation) AS node_value
FROM ({" UNION ALL ".join(f"FROM rows_{depth}" for depth in range(6))})
LEFT JOIN ({" UNION ALL ".join(f"FROM splits_{depth}" for depth in range(5))}) USING (plant_id, node_id)
GROUP BY ALL"""

HOURLY_BASELINE_SCORES = f"""WITH {FOLDS_CTE}
SELECT plant_id, fold_no, count(*) AS n_valid, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
       CASE WHEN n_valid < 2 THEN NULL WHEN min(generation) = max(generation) THEN (rmse < 1e-9)::DOUBLE
            ELSE 1 - avg(error ^ 2) / var_pop(generation) END AS r2
FROM (SELECT *, generation - coalesce(avg(generation) FILTER (fits) OVER (PARTITION BY plant_id, fold_no, hour(ts)),
                                      avg(generation) FILTER (fits) OVER (PARTITION BY plant_id, fold_no)) AS error
      FROM folds)
WHERE NOT fits GROUP BY plant_id, fold_no"""

_KNOWN_HEADERS = [
    "",
    *SHORT_HEADERS.values(),
    *(LONG_HEADERS[name] for name in SHORT_HEADERS),
]

EXTRA_COLUMN_RANGES = f"""WITH {prepared_files_cte("history_files")},
training AS (
    SELECT plant_id, plant_id || '_full.csv' AS file_path, line_no FROM delivered
    WHERE radiation IS NOT NULL AND generation IS NOT NULL WINDOW plant AS (PARTITION BY plant_id)
    QUALIFY row_number() OVER (plant ORDER BY ts, line_no) <= count(*) OVER plant * 4 // 5),
own AS (
    SELECT file_path, title, min(place) AS place
    FROM (SELECT file_path, unnest(cells) AS title, generate_subscripts(cells, 1) AS place
          FROM prepared_lines WHERE line_no = 1)
    WHERE place > 1 AND title NOT IN {_KNOWN_HEADERS} GROUP BY ALL)
SELECT plant_id, title, min(value) AS lo, max(value) AS hi, avg(value) AS mean
FROM (SELECT plant_id, title, {parse_number_sql("cells[place]")} AS value
      FROM training JOIN prepared_lines USING (file_path, line_no) JOIN own USING (file_path))
WHERE value IS NOT NULL GROUP BY ALL"""

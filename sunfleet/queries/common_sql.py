"""SQL fragments shared by the reference queries (DuckDB dialect).

The queries favor straightforward logic over performance, so that they independently verify the Spark jobs.
"""

MONTHS = [f"month_{month}" for month in range(1, 13)]
FEATURES = ["radiation", "temperature", "humidity", *MONTHS, "hour_cos"]
FEATURE_NAMES_SQL = f"[{', '.join(repr(name) for name in FEATURES)}]"
FEATURE_VALUES_SQL = f"[{', '.join(FEATURES)}]::DOUBLE[]"
CALENDAR_COLUMNS_SQL = (
    ", ".join(f"(month(ts) = {month})::INT AS month_{month}" for month in range(1, 13))
    + ", round(cos(2 * pi() * hour(ts) / 24), 12) + 0.0 AS hour_cos"
)


def format_each(template: str, names: list[str]) -> str:
    return ", ".join(template.format(name) for name in names)


def nan_to_null_sql(table: str, *columns: str) -> str:
    return f"SELECT * REPLACE ({format_each('if(isnan({0}), NULL, {0}) AS {0}', list(columns))}) FROM {table}"


def parse_number_sql(text_expr: str, decimal_separators: str = ".,") -> str:
    pattern = rf"\s*[+-]?(\d+[{decimal_separators}]?\d*|[{decimal_separators}]\d+)([eE][+-]?\d+)?\s*"
    return f"if(regexp_full_match({text_expr}, '{pattern}'), try_cast(replace({text_expr}, ',', '.') AS DOUBLE), NULL)"


def metrics_sql(actual: str, predicted: str) -> str:
    squared_error = f"({actual} - {predicted}) ^ 2"
    return f"""avg(abs({actual} - {predicted})) AS mae, avg({squared_error}) AS mse, sqrt(avg({squared_error})) AS rmse,
        CASE WHEN count(*) < 2 THEN NULL
             WHEN min({actual}) = max({actual}) THEN (sum({squared_error}) = 0)::DOUBLE
             ELSE 1 - avg({squared_error}) / var_pop({actual}) END AS r2"""


HISTORY_CTE = f"history AS ({nan_to_null_sql('plant_hours', 'generation', 'radiation', 'temperature', 'humidity')})"

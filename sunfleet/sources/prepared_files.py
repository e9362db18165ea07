"""Reader for prepared hourly CSV files, ``<plant>_full.csv``: a timestamp, then measures with long or short headers."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import HISTORY_VALUE_COLUMNS
from sunfleet.functions import evaluate_once, sql_literal, sql_literal_list
from sunfleet.functions.text import cells, split_lines, parse_number
from sunfleet.functions.times import parse_full_timestamp
from sunfleet.operators.lookup import Lookup
from sunfleet.sources.files import Delivery, to_file_splits
from sunfleet.sources.station_files import MEASURE_HEADERS
from sunfleet.sources.workbooks import SHEET_COLUMNS
from sunfleet.workspace import materialize, materialize_with_metrics

FILE_SUFFIX = "_full.csv"
IS_PLANT_FILE = f"endswith(file_path, '{FILE_SUFFIX}') AND NOT contains(file_path, '/')"

# A column uses either its header from the workbooks or station files, or one of these short aliases.
SHORT_HEADERS = {
    "generation": "GERACAO",
    "radiation": "RADIACAO",
    "temperature": "TEMPERATURA",
    "humidity": "UMIDADE",
    "precipitation": "PRECIPITACAO",
    "pressure": "PATM",
    "dew_point": "TEMPERATURA_ORVALHO",
    "wind_speed": "VEL_VENTO",
    "lat": "COORD_N",
    "lon": "COORD_E",
}
LONG_HEADERS = {
    **MEASURE_HEADERS,
    "radiation": "radiation",
    **{name: SHEET_COLUMNS[f"{name}_text"] for name in ("generation", "lat", "lon")},
}

_SEPARATOR = ","
_KNOWN_HEADERS = [
    "",
    *(
        headers[name]
        for headers in (LONG_HEADERS, SHORT_HEADERS)
        for name in HISTORY_VALUE_COLUMNS
    ),
]
_ENCODED_PREFIX = "encoded-"


def encoded_file_name_sql(plant_id: str) -> str:
    """Return SQL for the hashed file name used when a plant ID is not valid in a file name.

    The first header field of such a file holds the hex-encoded plant ID.
    """
    return f"'{_ENCODED_PREFIX}' || sha2({plant_id}, 256) || '{FILE_SUFFIX}'"


def _column_index_sql(name: str) -> str:
    """Return SQL for the index of the first column with a measure's long or short header, or null if absent."""
    index_exprs = (
        f"nullif(array_position(titles, {sql_literal(headers[name])}), 0)"
        for headers in (LONG_HEADERS, SHORT_HEADERS)
    )
    return f"int(least({', '.join(index_exprs)}))"


def standardize_column_names(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, followed by every measure as a numeric column with its standard name.

    Intended for external tables that use the CSV headers as column names. Each measure comes from the first matching
    column, which may be a string column, and is null if none matches.
    """

    def measure_sql(name: str) -> str:
        for column, dtype in df.dtypes:
            if column in (name, LONG_HEADERS[name], SHORT_HEADERS[name]):
                return (
                    parse_number(f"`{column}`")
                    if dtype == "string"
                    else f"nanvl(double(`{column}`), NULL)"
                )
        return "double(NULL)"

    return df.selectExpr(
        *passthrough_columns,
        *(f"{measure_sql(name)} AS {name}" for name in HISTORY_VALUE_COLUMNS),
    )


def _parse_splits(splits: DataFrame, plant_id: str | None) -> DataFrame:
    """Parse splits into one typed row per timestamped line, with `place` as the line's index within its split.

    The first line of each split is always kept and carries the split's metadata in `about`.
    """
    header_id_expr = (
        f"string(unhex(substring_index(string(header), '{_SEPARATOR}', 1)))"
    )
    plant_id_expr = f"""CASE
        WHEN startswith(file_path, '{_ENCODED_PREFIX}') AND file_path = {encoded_file_name_sql(header_id_expr)} THEN {header_id_expr}
        WHEN {IS_PLANT_FILE} THEN left(file_path, length(file_path) - {len(FILE_SUFFIX)}) END"""
    present_columns = ", ".join(
        f"if({name}_at IS NULL, NULL, '{name}')" for name in HISTORY_VALUE_COLUMNS
    )
    metadata_expr = f"struct(fault, n_lines, array_compact(array({present_columns})) AS column_names)"
    other_values_expr = (
        f"transform(others_at, column_no -> {parse_number('get(cells, column_no)')})"
    )
    return (
        splits.selectExpr(
            "file_path",
            "piece_no",
            f"{plant_id_expr if plant_id is None else sql_literal(plant_id)} AS plant_id",
            "string(file_bytes) AS text",
            """CASE WHEN plant_id IS NULL THEN 'ignored_path' WHEN text IS NULL THEN 'unreadable'
                WHEN piece_no = 0 AND text = '' THEN 'empty'
                WHEN NOT is_valid_utf8(text) OR contains(text, chr(0)) THEN 'not_text' END AS fault""",
            f"if(fault IS NULL, {split_lines('make_valid_utf8(string(header))', 2)}[0], '') AS title_line",
        )
        # The first column is never a measure.
        .selectExpr(
            "*",
            f"{cells('title_line', _SEPARATOR)} AS named",
            "slice(named, 2, size(named)) AS titles",
        )
        .selectExpr(
            "* EXCEPT (text, title_line, named, titles)",
            *(
                f"{_column_index_sql(name)} AS {name}_at"
                for name in HISTORY_VALUE_COLUMNS
            ),
            f"array_except(titles, array({sql_literal_list(_KNOWN_HEADERS)})) AS other_titles",
            "transform(other_titles, title -> int(array_position(titles, title))) AS others_at",
            f"if(fault IS NULL, {split_lines('text')}, array('')) AS lines",
            "size(lines) - 1 AS n_lines",
        )
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (place, line)")
        .selectExpr("*", f"{evaluate_once(cells('line', _SEPARATOR))} AS cells")
        .selectExpr(
            "file_path",
            "piece_no",
            "place",
            "plant_id",
            f"if(piece_no + place > 0, {parse_full_timestamp('cells[0]')}, NULL) AS ts",
            *(
                f"{parse_number(f'get(cells, {name}_at)')} AS {name}"
                for name in HISTORY_VALUE_COLUMNS
            ),
            f"map_from_arrays(other_titles, {other_values_expr}) AS other_columns",
            f"if(place = 0, {metadata_expr}, NULL) AS about",
        )
        .where("place = 0 OR ts IS NOT NULL")
    )


class PreparedFiles:
    """The parsed rows, column names and rejections of a delivery of prepared files, given whole or as splits.

    The plant ID is derived from the file name. If `plant_id` is given, it applies to all files regardless of name.

    Each split is read and parsed once, independently. The metadata of a file's splits is then combined to compute line
    numbers and to reject the whole file if any split is invalid. `outcomes` has one row per file, with its
    `plant_id`, `column_names` and rejection `reason`, if any.
    """

    def __init__(self, files: DataFrame, plant_id: str | None = None):
        self._parsed = materialize(
            _parse_splits(
                files if "piece_no" in files.columns else to_file_splits(files),
                plant_id,
            )
        )
        needs_adjustment = "fault IS NULL AND (piece_no > 0 OR reason IS NOT NULL)"
        splits, metrics = materialize_with_metrics(
            self._parsed.where("place = 0")
            .select("file_path", "piece_no", "plant_id", "about.*")
            .selectExpr(
                "*",
                "min(fault) OVER (PARTITION BY file_path) AS reason",
                "sum(n_lines) OVER (PARTITION BY file_path ORDER BY piece_no) - n_lines AS lines_before",
            ),
            f"count_if({needs_adjustment}) AS n_to_mend",
        )
        column_names_expr = "if(reason IS NULL, column_names, NULL) AS column_names"
        self.outcomes = splits.where("piece_no = 0").selectExpr(
            "file_path", "plant_id", column_names_expr, "reason"
        )
        adjustments = splits.where(needs_adjustment).select(
            "file_path", "piece_no", "reason", "lines_before"
        )
        self._mendings = Lookup.of(adjustments) if metrics["n_to_mend"] else None

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, plant_id: str | None = None
    ) -> "PreparedFiles":
        """Load prepared files from a folder, an archive or a single file."""
        return cls(
            Delivery.at(spark, location).pieces(
                IS_PLANT_FILE if plant_id is None else "true"
            ),
            plant_id,
        )

    def rows(self, other_columns: bool = False) -> DataFrame:
        """Return one typed row per line that starts with a timestamp, keyed by `file_path`, `plant_id` and `line_no`.

        If `other_columns` is set, include a map from the headers of any extra named columns to their numeric values.
        """
        df = self._parsed.where("ts IS NOT NULL")
        line_no_expr = "place + 1L"
        if self._mendings:
            df = self._mendings.attach(df, ["file_path", "piece_no"], "left").where(
                "reason IS NULL"
            )
            line_no_expr += " + coalesce(lines_before, 0)"
        value_columns = (
            [*HISTORY_VALUE_COLUMNS, "other_columns"]
            if other_columns
            else HISTORY_VALUE_COLUMNS
        )
        return df.selectExpr(
            "file_path", "plant_id", f"{line_no_expr} AS line_no", "ts", *value_columns
        )

    def columns(self) -> DataFrame:
        """Return each readable file's `plant_id` and the standard `column_names` found in its header."""
        return self.outcomes.where("reason IS NULL").select("plant_id", "column_names")

    def rejected(self) -> DataFrame:
        """Return the `file_path` and `reason` of each rejected file."""
        return self.outcomes.where("reason IS NOT NULL").select("file_path", "reason")

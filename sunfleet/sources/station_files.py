"""Weather station files: ``<year>/<name>.csv``, eight lines about the station, a header line, then readings.

Encodings and columns differ from file to file, so every file is bound by its own header. All of it is done with
built-in expressions.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from sunfleet.functions import exprs, sql_literal, sql_literal_list
from sunfleet.functions.geodesy import is_valid_coordinate
from sunfleet.functions.text import cells, decode_text, split_lines, parse_number
from sunfleet.functions.times import parse_station_timestamp
from sunfleet.operators.lookup import Lookup
from sunfleet.sources.files import parse_delimited_lines

# Line numbers, from 1, of the station's id and coordinates and of the column titles.
ID_LINE = 4
LAT_LINE = 5
LON_LINE = 6
HEADER_LINE = 9

# The files' column titles, by the name that each column has here.
DATE_HEADER = "Data"
TIME_HEADER = "Hora UTC"
MEASURE_HEADERS = {
    "radiation": "RADIACAO GLOBAL (Kj/m²)",
    "temperature": "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
    "humidity": "UMIDADE RELATIVA DO AR, HORARIA (%)",
    "precipitation": "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
    "pressure": "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)",
    "dew_point": "TEMPERATURA DO PONTO DE ORVALHO (°C)",
    "wind_speed": "VENTO, VELOCIDADE HORARIA (m/s)",
    "wind_gust": "VENTO, RAJADA MAXIMA (m/s)",
    "wind_direction": "VENTO, DIREÇÃO HORARIA (gr) (° (gr))",
}

FILE_METADATA_SCHEMA = (
    "file_path string, folder_year int, station_id string, titles array<string>, lat double, lon double,"
    " has_site boolean, has_readings boolean, fault string"
)

_SEPARATOR = ";"
_PATH_PATTERN = r"^\d{4}/[^/]+\.(csv|CSV)\z"
_STATION_YEAR_KEY = ["station_id", "folder_year"]


def _header_cells_sql(line_no: int) -> str:
    return cells(f"get(head, {line_no - 1})", _SEPARATOR)


def _column_index_sql(title: str) -> str:
    """The index of the leftmost column with a title, or -1."""
    return f"int(array_position(titles, {title})) - 1"


def _parse_file_metadata(files: DataFrame) -> DataFrame:
    """One row per file with what its head says, whether it can supply readings, and its first fault."""
    return (
        files.selectExpr(
            "file_path",
            "length(file_bytes) = 0 AS is_empty",
            f"CASE WHEN file_path RLIKE r'{_PATH_PATTERN}' THEN int(substr(file_path, 1, 4)) END AS folder_year",
            f"{split_lines(decode_text('file_bytes'), HEADER_LINE + 1)} AS head",
        )
        .selectExpr(
            "* EXCEPT (head)",
            f"get({_header_cells_sql(ID_LINE)}, 1) AS station_id",
            f"get({_header_cells_sql(LAT_LINE)}, 1) AS lat_text",
            f"get({_header_cells_sql(LON_LINE)}, 1) AS lon_text",
            f"{_header_cells_sql(HEADER_LINE)} AS titles",
        )
        .selectExpr(
            "file_path",
            "folder_year",
            "station_id",
            "titles",
            f"{parse_number('lat_text')} AS lat",
            f"{parse_number('lon_text')} AS lon",
            f"(folder_year IS NOT NULL AND station_id != '' AND {is_valid_coordinate('lat', 'lon')}) IS TRUE AS has_site",
            f"""(folder_year IS NOT NULL AND station_id != '' AND array_contains(titles, {sql_literal(DATE_HEADER)})
                AND array_contains(titles, {sql_literal(TIME_HEADER)})) IS TRUE AS has_readings""",
            """CASE WHEN folder_year IS NULL THEN 'ignored_path' WHEN is_empty IS NULL THEN 'unreadable'
                WHEN is_empty THEN 'empty' WHEN NOT has_site THEN 'bad_head'
                WHEN NOT has_readings THEN 'no_time_columns' END AS fault""",
        )
    )


class StationFiles:
    """The headers, readings and faults of a delivery of station files.

    All but the readings follow from the files' `heads`, which may be given if they were kept from an earlier look.
    """

    def __init__(self, files: DataFrame | None, heads: DataFrame | None = None):
        self._files = files
        self.heads = Lookup.of(_parse_file_metadata(files) if heads is None else heads)

    def headers(self) -> DataFrame:
        """The station id and coordinates of every file with a usable head."""
        return self.heads.table.where("has_site").selectExpr(
            "file_path", "folder_year", "station_id", "lat", "lon"
        )

    @cached_property
    def used(self) -> Lookup:
        """The file that supplies each station's year, the least path among several, with its column positions."""
        known = sql_literal_list([DATE_HEADER, TIME_HEADER, *MEASURE_HEADERS.values()])
        return Lookup.of(
            self.heads.table.where("has_readings")
            .groupBy(*_STATION_YEAR_KEY)
            .agg(
                *exprs(
                    "min(file_path) AS file_path", "min_by(titles, file_path) AS titles"
                )
            )
            .selectExpr(
                *_STATION_YEAR_KEY,
                "file_path",
                f"{_column_index_sql(sql_literal(DATE_HEADER))} AS date_at",
                f"{_column_index_sql(sql_literal(TIME_HEADER))} AS time_at",
                *(
                    f"{_column_index_sql(sql_literal(title))} AS {name}_at"
                    for name, title in MEASURE_HEADERS.items()
                ),
                f"array_except(titles, array('', {known})) AS other_titles",
                f"transform(other_titles, title -> {_column_index_sql('title')}) AS others_at",
            )
        )

    def readings(self, stations: Lookup | None = None) -> DataFrame:
        """One row per dated line of the used files, optionally only for some stations.

        `other_measures` maps the titles of any further named columns, such as hourly maxima, to their values.
        Files of other stations are dropped before their lines are split.
        """
        used = self.used.within(stations, ["station_id"]) if stations else self.used
        texts = used.attach(self._files, ["file_path"]).selectExpr(
            "* EXCEPT (file_bytes)", f"{decode_text('file_bytes')} AS text"
        )
        return (
            parse_delimited_lines(texts, _SEPARATOR, HEADER_LINE + 1)
            .selectExpr(
                "file_path",
                "line_no",
                "folder_year",
                "station_id",
                f"{parse_station_timestamp('get(cells, date_at)', 'get(cells, time_at)')} AS ts",
                *(
                    f"{parse_number(f'get(cells, {name}_at)')} AS {name}"
                    for name in MEASURE_HEADERS
                ),
                f"""map_from_arrays(other_titles, transform(others_at, place -> {parse_number("get(cells, place)")}))
                    AS other_measures""",
            )
            .where("ts IS NOT NULL")
        )

    def declared_measures(self) -> DataFrame:
        """`station_id` and `measure_names` of each used file; further columns go by their titles."""
        standard = ", ".join(
            f"if({name}_at >= 0, '{name}', NULL)" for name in MEASURE_HEADERS
        )
        return self.used.table.selectExpr(
            "station_id",
            f"array_compact(array({standard})) || other_titles AS measure_names",
        )

    def rejected(self) -> DataFrame:
        """`file_path` and `reason` of each file that is ignored or cannot be used in full."""
        used = self.used.select("file_path", "true AS is_used")
        return (
            used.attach(self.heads.table, ["file_path"], "left")
            .where("fault IS NOT NULL OR is_used IS NULL")
            .selectExpr("file_path", "coalesce(fault, 'superseded') AS reason")
        )

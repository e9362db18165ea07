"""Reference SQL for `sunfleet.queries.ingest`. Workbook queries are omitted because SQL cannot parse workbooks."""

from sunfleet.queries.common_sql import HISTORY_CTE, parse_number_sql
from sunfleet.sources.prepared_files import LONG_HEADERS, SHORT_HEADERS
from sunfleet.sources.station_files import MEASURE_HEADERS

SOLAR_CTE = rf"""
solar AS (
    SELECT row_id, plant_id,
           CASE WHEN serial < 50000 THEN (DATE '1899-12-30' + trunc(serial)::INT)::TIMESTAMP
                WHEN length(day) >= 10 AND day[5] = '-' THEN try_strptime(day[:10], '%Y-%m-%d')
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(day, '%d/%m/%Y')
           END + to_hours((trunc(hour)::BIGINT % 24 + 24) % 24) AS ts,
           {parse_number_sql("generation_text")} AS generation, {parse_number_sql("lat_text")} AS lat, {parse_number_sql("lon_text")} AS lon,
           received_at
    FROM (SELECT *, trim(day_text) AS day, {parse_number_sql("day_text", ".")} AS serial, {parse_number_sql("hour_text", ".")} AS hour
          FROM generation_cells WHERE energy_source = 'Solar Fotovoltaica' AND plant_id IS NOT NULL))"""

PARSED_GENERATION = f"WITH {SOLAR_CTE} SELECT * EXCLUDE (received_at) FROM solar"

EXPORTED_GENERATION = f"""WITH {SOLAR_CTE}
SELECT plant_id, count(*) AS n_rows, count(*) - count(ts) AS n_undated, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(generation) AS generation_sum
FROM solar GROUP BY plant_id"""


def _split_lines_sql(table: str, separator: str) -> str:
    return rf"""SELECT file_path, line_no::INT AS line_no,
        [trim(cell, '"')
         FOR cell IN regexp_extract_all('{separator}' || line, '{separator}("[^"]*"|[^{separator}]*)', 1)]
            AS cells
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT file_path, regexp_split_to_array(text, '\r?\n') AS lines FROM {table}))"""


def _station_cell_sql(header: str) -> str:
    return f"cells[list_position(titles, '{header}')]"


STATION_FILES_CTE = rf"""
station_texts AS (
    SELECT file_path, coalesce(try(decode(file_bytes)), array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '')) AS text
    FROM station_files WHERE regexp_full_match(file_path, '\d{{4}}/[^/]+\.(csv|CSV)')),
station_lines AS ({_split_lines_sql("station_texts", ";")}),
heads AS (
    SELECT file_path, file_path[:4]::INT AS folder_year, max(cells[2]) FILTER (line_no = 4) AS station_id,
           max({parse_number_sql("cells[2]")}) FILTER (line_no = 5) AS lat, max({parse_number_sql("cells[2]")}) FILTER (line_no = 6) AS lon,
           any_value(cells) FILTER (line_no = 9) AS titles
    FROM station_lines GROUP BY file_path),
used AS (
    SELECT * FROM heads WHERE station_id <> '' AND list_has_all(titles, ['Data', 'Hora UTC'])
    QUALIFY row_number() OVER (PARTITION BY station_id, folder_year ORDER BY file_path) = 1),
file_readings AS (
    SELECT file_path, line_no, folder_year, station_id,
           try_strptime(day || ' ' || if(length(time) >= 4, time[:2] || ':' || time[3:4], '00:00'), '%Y/%m/%d %H:%M')
               AS ts,
           {", ".join(f"{parse_number_sql(_station_cell_sql(header))} AS {name}" for name, header in MEASURE_HEADERS.items())}
    FROM (SELECT *, {_station_cell_sql("Data")} AS day, {_station_cell_sql("Hora UTC")} AS time
          FROM used JOIN station_lines USING (file_path) WHERE line_no > 9)
    WHERE ts IS NOT NULL)"""

STATION_FILE_HEADERS = f"""WITH {STATION_FILES_CTE}
SELECT file_path, folder_year, station_id, lat, lon
FROM heads WHERE station_id <> '' AND abs(lat) <= 90 AND abs(lon) <= 180"""

STATION_FILE_READINGS = f"WITH {STATION_FILES_CTE} SELECT * FROM file_readings"


def _prepared_value_sql(name: str) -> str:
    positions = ", ".join(
        f"list_position(titles[2:], '{headers[name]}')"
        for headers in (LONG_HEADERS, SHORT_HEADERS)
    )
    return f"{parse_number_sql(f'cells[least({positions}) + 1]')} AS {name}"


def prepared_files_cte(table: str) -> str:
    return rf"""
prepared_texts AS (
    SELECT file_path, try(decode(file_bytes)) AS text FROM {table}
    WHERE regexp_full_match(file_path, '[^/]*_full\.csv') AND text <> '' AND NOT contains(text, chr(0))),
prepared_lines AS ({_split_lines_sql("prepared_texts", ",")}),
delivered AS (
    SELECT file_path[:-10] AS plant_id, line_no, try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') AS ts,
           {", ".join(_prepared_value_sql(name) for name in SHORT_HEADERS)}
    FROM prepared_lines
    JOIN (SELECT file_path, cells AS titles FROM prepared_lines WHERE line_no = 1) USING (file_path)
    WHERE line_no > 1 AND ts IS NOT NULL)"""


PREPARED_FILES_CTE = prepared_files_cte("prepared_files")
PREPARED_FILE_ROWS = f"WITH {PREPARED_FILES_CTE} SELECT * FROM delivered"

LIMITS_CTE = """
limits(column_name, issue, limit_value) AS (VALUES
    ('radiation', 'below_min', 0::DOUBLE), ('radiation', 'above_max', 5000),
    ('temperature', 'below_min', -50), ('temperature', 'above_max', 60),
    ('humidity', 'below_min', 0), ('humidity', 'above_max', 100),
    ('generation', 'below_min', 0))"""


def out_of_range_sql(table: str) -> str:
    return f"""(UNPIVOT {table} ON generation, radiation, temperature, humidity INTO NAME column_name VALUE bad_value)
        JOIN limits USING (column_name)
        WHERE if(issue = 'below_min', bad_value < limit_value, bad_value > limit_value)"""


FILE_ISSUES = f"""
SELECT plant_id, issue, column_name, count(*) AS n_rows, limit_value FROM {out_of_range_sql("delivered")} GROUP BY ALL
UNION ALL
SELECT plant_id, 'duplicate_ts', 'ts', count(*) - count(DISTINCT ts) AS n_rows, NULL
FROM delivered GROUP BY plant_id HAVING n_rows > 0
UNION ALL
SELECT file_path[:-10], 'missing_column', name, NULL, NULL
FROM (SELECT *, unnest(['radiation', 'generation']) AS name,
             unnest([['radiation', 'RADIACAO'], ['{LONG_HEADERS["generation"]}', 'GERACAO']]) AS titles
      FROM prepared_lines WHERE line_no = 1)
WHERE NOT list_has_any(cells[2:], titles)"""

PREPARED_FILE_ISSUES = f"WITH {PREPARED_FILES_CTE}, {LIMITS_CTE} {FILE_ISSUES}"

REPLACED_PLANTS = f"""WITH {PREPARED_FILES_CTE}, {HISTORY_CTE}
SELECT plant_id, outcome, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, sum(generation) AS generation_sum
FROM (SELECT plant_id, ts, generation, 'kept' AS outcome FROM history ANTI JOIN delivered USING (plant_id)
      UNION ALL
      SELECT plant_id, ts, generation, if(plant_id IN (SELECT plant_id FROM history), 'replaced', 'added')
      FROM delivered)
GROUP BY ALL"""

MERGED_HOURS = f"""WITH {PREPARED_FILES_CTE}, {HISTORY_CTE},
old AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY plant_id, ts ORDER BY row_id DESC) = 1),
new AS (SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY plant_id, ts ORDER BY line_no DESC) = 1)
SELECT plant_id, count(*) AS n_hours, count(line_no) FILTER (row_id IS NULL) AS n_inserted,
       count(line_no) FILTER (row_id IS NOT NULL) AS n_updated, max(ts) AS last_ts,
       sum(if(line_no IS NULL, old.generation, new.generation)) AS generation_sum,
       sum(if(line_no IS NULL, old.radiation, new.radiation)) AS radiation_sum
FROM old FULL JOIN new USING (plant_id, ts) GROUP BY plant_id"""

"""Reference SQL for `sunfleet.queries.preparation`. It expands the full joins where the jobs only count rows."""

from sunfleet.columns import PREPARED_MEASURES, STATION_MEASURES
from sunfleet.queries.common_sql import format_each, parse_number_sql, nan_to_null_sql
from sunfleet.queries.ingest_sql import SOLAR_CTE

_PLANTS_CTE = f"""{SOLAR_CTE},
plants AS (
    SELECT plant_id, count(*) OVER (PARTITION BY plant_id) AS n_rows,
           if(abs(lat) <= 90 AND abs(lon) <= 180, lat, NULL) AS lat,
           if(abs(solar.lat) <= 90 AND abs(lon) <= 180, lon, NULL) AS lon
    FROM solar QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY row_id) = 1)"""

_STATIONS_CTE = f"""
stations AS (
    SELECT station_id, file_path, {parse_number_sql("lat_text")} AS lat, {parse_number_sql("lon_text")} AS lon,
           count(*) OVER (PARTITION BY station_id) AS n_headers
    FROM station_headers WHERE station_id <> '' AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY folder_year, file_path) = 1)"""

# Vincenty distance for every plant-station pair. No pairs are pruned, which rules out pruning errors.
_DISTANCES_CTE = """
passes AS (
    SELECT plant_id, site.station_id, 1 / 298.257223563::DOUBLE AS f,
           atan((1 - f) * tan(radians(lat))) AS u1, atan((1 - f) * tan(radians(site.lat))) AS u2,
           radians(site.lon - lon) AS gap, 0 AS pass, gap AS turn, 0::DOUBLE AS arc, 0::DOUBLE AS c2, 0::DOUBLE AS mid
    FROM (SELECT *, unnest((SELECT list(stations) FROM stations)) AS site FROM plants WHERE lat IS NOT NULL)
    UNION ALL
    SELECT plant_id, station_id, f, u1, u2, gap, pass + 1,
           gap + (1 - c) * f * s * (arc + c * sin(arc) * (mid + c * cos(arc) * (2 * mid ^ 2 - 1))), arc, c2, mid
    FROM (SELECT *,
                 atan2(sqrt((cos(u2) * sin(turn)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2),
                       sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS arc,
                 if(arc = 0, 0, cos(u1) * cos(u2) * sin(turn) / sin(arc)) AS s, 1 - s ^ 2 AS c2,
                 if(c2 <= 0, 0, cos(arc) - 2 * sin(u1) * sin(u2) / c2) AS mid,
                 f / 16 * c2 * (4 + f * (4 - 3 * c2)) AS c
          FROM (SELECT * EXCLUDE (arc, c2, mid) FROM passes WHERE pass < 5))),
distances AS (
    SELECT *, c2 * (1 / (1 - f) ^ 2 - 1) AS uu, (sqrt(1 + uu) - 1) / (sqrt(1 + uu) + 1) AS k,
           k * (1 - 3 / 8 * k ^ 2) AS b,
           6378.137 * (1 - f) * (1 + k ^ 2 / 4) / (1 - k) * (arc - b * sin(arc) * (mid + b / 4 * (
               cos(arc) * (2 * mid ^ 2 - 1) - b / 6 * mid * (4 * sin(arc) ^ 2 - 3) * (4 * mid ^ 2 - 3))))
               AS distance_km
    FROM passes WHERE pass = 5)"""

CANDIDATES_CTE = f"""RECURSIVE {_PLANTS_CTE}, {_STATIONS_CTE}, {_DISTANCES_CTE},
candidates AS (
    SELECT plant_id,
           (row_number() OVER (PARTITION BY plant_id ORDER BY distance_km, station_id) - 1)::INT AS station_rank,
           station_id, distance_km
    FROM distances QUALIFY station_rank < 3)"""

READINGS_CTE = f"readings AS ({nan_to_null_sql('weather_readings', *STATION_MEASURES)} WHERE ts IS NOT NULL)"
_QUALITY_MEASURES = [name for name in STATION_MEASURES if name != "precipitation"]


def _readings_at_rank_sql(rank: int) -> str:
    return f"(SELECT plant_id, ts, reading AS r{rank} FROM offered WHERE station_rank = {rank})"


def _zero_days_sql(table: str, span_keys: str) -> str:
    """Build the zero-day ratio and station selection CTEs. `table` has a `reading` per candidate and joined row."""
    return f"""
judged AS (
    SELECT DISTINCT * FROM (SELECT station_id, unnest(measure_names) AS measure_name FROM station_headers)
    WHERE measure_name IN {_QUALITY_MEASURES}),
daily AS (
    UNPIVOT (SELECT plant_id, station_rank, ts::DATE AS day, {format_each("sum(reading.{0}) AS {0}", _QUALITY_MEASURES)}
             FROM {table} GROUP BY ALL)
    ON {", ".join(_QUALITY_MEASURES)} INTO NAME measure_name VALUE total),
ratios AS (
    SELECT plant_id, station_rank, measure_name, station_id, total_days,
           (total_days - count(total) FILTER (abs(total) >= 1e-6))::INT AS zero_days,
           zero_days / total_days AS zero_ratio
    FROM (SELECT {span_keys}, (max(ts)::DATE - min(ts)::DATE + 1)::INT AS total_days FROM {table} GROUP BY ALL)
    JOIN candidates USING ({span_keys}) JOIN judged USING (station_id)
    LEFT JOIN daily USING (plant_id, station_rank, measure_name)
    GROUP BY plant_id, station_rank, measure_name, station_id, total_days),
choice AS (
    SELECT plant_id, station_id, station_rank, distance_km, max(zero_ratio) AS worst_ratio
    FROM ratios JOIN candidates USING (plant_id, station_rank, station_id)
    GROUP BY plant_id, station_id, station_rank, distance_km HAVING worst_ratio <= 0.75
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY station_rank) = 1)"""


_DATED_CTE = "dated AS (SELECT * FROM solar WHERE plant_id NOT IN (SELECT plant_id FROM solar WHERE ts IS NULL))"


def _prepared_cte(shift_hours: int = 0) -> str:
    return f"""{CANDIDATES_CTE}, {READINGS_CTE}, {_DATED_CTE},
offered AS (SELECT plant_id, station_rank, ts, readings AS reading FROM candidates JOIN readings USING (station_id)),
reporting AS (SELECT plant_id, year(ts) AS year, count(DISTINCT station_rank) AS n FROM offered GROUP BY ALL),
aligned AS (
    SELECT plant_id, ts, r0, r1, r2
    FROM (SELECT *, year(ts) AS year FROM {_readings_at_rank_sql(0)} FULL JOIN {_readings_at_rank_sql(1)} USING (plant_id, ts)
          FULL JOIN {_readings_at_rank_sql(2)} USING (plant_id, ts))
    JOIN reporting USING (plant_id, year)
    WHERE n = list_count([r0.reading_id, r1.reading_id, r2.reading_id])),
joined AS (
    SELECT * FROM (SELECT row_id, plant_id, ts + to_hours({shift_hours}) AS ts, generation FROM dated)
    JOIN aligned USING (plant_id, ts)),
pairs AS (SELECT row_id, plant_id, ts, generation, unnest([0, 1, 2]) AS station_rank, unnest([r0, r1, r2]) AS reading
          FROM joined),
{_zero_days_sql("pairs", "plant_id")},
prepared AS (
    SELECT row_id, plant_id, ts, station_id, generation, {format_each("reading.{0} AS {0}", list(PREPARED_MEASURES))}
    FROM pairs JOIN choice USING (plant_id, station_rank))"""


def _fleet_summary_sql(shift_hours: int) -> str:
    return f"""WITH {_prepared_cte(shift_hours)}
SELECT plant_id, station_id, station_rank, sum(n)::BIGINT AS n_rows, (max(day) - min(day) + 1)::INT AS total_days,
       (total_days - count(*) FILTER (abs(total) >= 1e-6))::INT AS zero_days,
       (total_days - count(total))::INT AS days_without_data, min(day) AS first_day, max(day) AS last_day, lat, lon
FROM (SELECT plant_id, ts::DATE AS day, count(*) AS n, sum(generation) AS total FROM prepared GROUP BY ALL)
JOIN choice USING (plant_id) JOIN plants USING (plant_id)
GROUP BY plant_id, station_id, station_rank, lat, lon"""


PLANT_SITES = f"WITH {_PLANTS_CTE} SELECT * FROM plants"
STATION_SITES = f"WITH {_STATIONS_CTE} SELECT * FROM stations"
NEAREST_STATIONS = f"WITH {CANDIDATES_CTE} SELECT * FROM candidates"
STATION_QUALITY_RATIOS = f"WITH {_prepared_cte()} SELECT * FROM ratios"
CHOSEN_STATIONS = f"WITH {_prepared_cte()} SELECT * FROM choice"
PREPARED_HOURS = f"WITH {_prepared_cte()} SELECT * FROM prepared"
FLEET_SUMMARY = _fleet_summary_sql(shift_hours=0)
FLEET_SUMMARY_FROM_LOCAL_TIME = _fleet_summary_sql(shift_hours=3)

SITE_LAYERS = f"""WITH {_PLANTS_CTE}, {_STATIONS_CTE}
SELECT *, lon BETWEEN -74 AND -28 AND lat BETWEEN -34 AND 6 AS in_viewport,
       count(*) OVER (PARTITION BY site_kind) AS n_in_layer
FROM (SELECT 'plant' AS site_kind, plant_id AS site_id, lat, lon FROM plants WHERE lat IS NOT NULL
      UNION ALL SELECT 'station', station_id, lat, lon FROM stations)"""

SHARED_STATION_GROUPS = f"""WITH {CANDIDATES_CTE},
links AS (SELECT a.plant_id, b.plant_id AS other FROM candidates a JOIN candidates b USING (station_id)),
reach AS (SELECT * FROM links UNION SELECT reach.plant_id, links.other
      FROM reach JOIN links ON reach.other = links.plant_id),
groups AS (SELECT plant_id, min(other) AS group_id, count(*) AS n_plants FROM reach GROUP BY plant_id)
SELECT plant_id, group_id, n_plants, n_stations FROM groups
JOIN (SELECT group_id, count(DISTINCT station_id) AS n_stations
      FROM groups JOIN candidates USING (plant_id) GROUP BY ALL)
USING (group_id)"""

CANDIDATE_READINGS = f"""WITH {CANDIDATES_CTE}, {READINGS_CTE}
SELECT station_id, n_plants, n_nearest, count(ts) AS n_readings, count(DISTINCT ts) AS n_hours,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT station_id, count(*) AS n_plants, count(*) FILTER (station_rank = 0) AS n_nearest
      FROM candidates GROUP BY ALL)
LEFT JOIN readings USING (station_id) GROUP BY ALL"""

_RANK_COLUMNS = "r{0}.radiation AS radiation_{0}, r{0}.temperature AS temperature_{0}, r{0}.humidity AS humidity_{0}"
ALIGNED_WEATHER = f"WITH {_prepared_cte()} SELECT plant_id, ts, {format_each(_RANK_COLUMNS, list('012'))} FROM aligned"

JOINED_WEATHER = f"""WITH {_prepared_cte()}
SELECT row_id, plant_id, ts, generation, {format_each("r{0}.radiation AS radiation_{0}", list("012"))} FROM joined"""

CANDIDATE_DAILY_SUMS = f"""WITH {_prepared_cte()}
SELECT plant_id, ts::DATE AS calendar_day, station_rank, {format_each("sum(reading.{0}) AS {0}", _QUALITY_MEASURES)}
FROM pairs WHERE reading.reading_id IS NOT NULL GROUP BY ALL"""

SKIPPED_PLANTS = f"""WITH {_prepared_cte()}
SELECT plant_id,
       CASE WHEN lat IS NULL THEN 'no_coordinates'
            WHEN plant_id NOT IN (SELECT plant_id FROM aligned) THEN 'no_weather'
            WHEN plant_id NOT IN (SELECT plant_id FROM dated) THEN 'bad_timestamp'
            WHEN plant_id NOT IN (SELECT plant_id FROM joined) THEN 'empty_join'
            ELSE 'no_station' END AS reason,
       n_rows
FROM plants ANTI JOIN choice USING (plant_id)"""

STORED_DATASETS = f"""WITH {_prepared_cte()}
SELECT plant_id, station_id, count(*) AS n_rows, count(DISTINCT ts) AS n_hours, min(ts) AS first_ts,
       max(ts) AS last_ts, sum(generation) AS generation_sum
FROM prepared GROUP BY ALL"""

OWN_HOURS_SUMMARY = f"""WITH {CANDIDATES_CTE}, {READINGS_CTE}, {_DATED_CTE},
wanted AS MATERIALIZED (SELECT * FROM dated JOIN candidates USING (plant_id)),
pairs AS (SELECT plant_id, station_rank, ts, generation, readings AS reading
          FROM wanted JOIN readings USING (station_id, ts)),
{_zero_days_sql("pairs", "plant_id, station_rank")}
SELECT plant_id, station_id, station_rank, (max(ts)::DATE - min(ts)::DATE + 1)::INT AS total_days,
       count(*) AS n_rows, count(DISTINCT ts) AS n_hours, sum(generation) AS generation_sum
FROM choice JOIN pairs USING (plant_id, station_rank) GROUP BY ALL"""

_PIPELINE_STEPS = ["reported", "any_station", "joined", "prepared", "usable"]
HOUR_LOSSES = f"""WITH {_prepared_cte()}
SELECT plant_id,
       {format_each("count(DISTINCT ts) FILTER (step = '{0}') AS n_{0}", _PIPELINE_STEPS)}
FROM (SELECT plant_id, ts, 'reported' AS step FROM solar
      UNION ALL SELECT plant_id, ts, 'any_station' FROM solar SEMI JOIN offered USING (plant_id, ts)
      UNION ALL SELECT plant_id, ts, 'joined' FROM joined
      UNION ALL SELECT plant_id, ts, 'prepared' FROM prepared
      UNION ALL SELECT plant_id, ts, 'usable' FROM prepared WHERE radiation IS NOT NULL AND generation IS NOT NULL)
GROUP BY plant_id"""

THRESHOLD_SWEEP = f"""WITH {_prepared_cte()},
served AS (
    SELECT threshold_pct, plant_id, min(station_rank) AS station_rank, min(distance_km) AS distance_km
    FROM (SELECT plant_id, station_rank, max(zero_days) AS zero_days, max(total_days) AS total_days,
                 unnest([0, 10, 25, 50, 75, 90]) AS threshold_pct
          FROM ratios GROUP BY plant_id, station_rank)
    JOIN candidates USING (plant_id, station_rank)
    WHERE 100 * zero_days <= threshold_pct * total_days GROUP BY ALL)
SELECT threshold_pct, count(plant_id) AS n_served, count(*) FILTER (station_rank > 0) AS n_fallback,
       (SELECT count(DISTINCT plant_id) FROM joined) - n_served AS n_unserved, avg(distance_km) AS mean_distance_km
FROM (SELECT unnest([0, 10, 25, 50, 75, 90]) AS threshold_pct) LEFT JOIN served USING (threshold_pct)
GROUP BY threshold_pct"""

CLOCK_OFFSETS = f"""WITH {_prepared_cte()},
produced AS (SELECT plant_id, ts, avg(generation) AS g FROM solar WHERE generation >= 0 GROUP BY ALL),
received AS (SELECT station_id, ts, avg(radiation) AS r FROM readings WHERE radiation BETWEEN 0 AND 5000 GROUP BY ALL),
shifts AS (SELECT plant_id, station_id, unnest(range(-6, 7))::INT AS shift_hours FROM choice),
scores AS (
    SELECT plant_id, shift_hours, count(*) AS n,
           if(min(g) < max(g) AND min(r) < max(r), corr(g, r), NULL) AS correlation
    FROM (SELECT * REPLACE (ts + to_hours(shift_hours) AS ts) FROM shifts JOIN produced USING (plant_id))
    JOIN received USING (station_id, ts) GROUP BY ALL)
SELECT plant_id, shift_hours, coalesce(n, 0) AS n_pairs, correlation,
       correlation IS NOT NULL AND row_number() OVER (
           PARTITION BY plant_id ORDER BY round(correlation, 9) DESC NULLS LAST, abs(shift_hours), shift_hours) = 1
           AS is_best
FROM shifts LEFT JOIN scores USING (plant_id, shift_hours)"""

STATION_OUTAGES = """
SELECT station_id, hour + INTERVAL 1 HOUR AS first_missing, next_hour - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', hour, next_hour) - 1 AS n_hours
FROM (SELECT *, lead(hour) OVER (PARTITION BY station_id ORDER BY hour) AS next_hour
      FROM (SELECT DISTINCT station_id, date_trunc('hour', ts) AS hour FROM weather_readings WHERE ts IS NOT NULL))
WHERE n_hours > 0"""

_VALID_RANGES = {
    "radiation": "0 AND 5000",
    "temperature": "-50 AND 60",
    "humidity": "0 AND 100",
}
_RANGE_CHECKED_COLUMNS = ", ".join(
    f"if({name} BETWEEN {bounds}, {name}, NULL) AS {name}"
    for name, bounds in _VALID_RANGES.items()
)
_IMPUTED_FLAG_TEMPLATE = "if(own.{0} IS NULL AND lent.{0} IS NOT NULL, '{0}', NULL)"

REPAIRED_WEATHER = f"""WITH RECURSIVE {_STATIONS_CTE}, {READINGS_CTE},
plants AS (SELECT station_id AS plant_id, lat, lon FROM stations), {_DISTANCES_CTE},
neighbors AS (
    SELECT plant_id AS needy, station_id, 1 / greatest(distance_km, 1) ^ 2 AS weight FROM distances
    WHERE plant_id <> station_id
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY distance_km, station_id) <= 3),
own AS (
    SELECT station_id, ts, reading_id, {_RANGE_CHECKED_COLUMNS} FROM readings SEMI JOIN stations USING (station_id)
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, reading_id DESC) = 1),
lent AS (
    SELECT needy AS station_id, ts,
           {format_each("sum(weight * {0}) / sum(weight) FILTER ({0} IS NOT NULL) AS {0}", [*_VALID_RANGES])}
    FROM neighbors JOIN own USING (station_id) GROUP BY needy, ts)
SELECT station_id, ts, reading_id, {format_each("coalesce(own.{0}, lent.{0}) AS {0}", [*_VALID_RANGES])},
       [name FOR name IN [{format_each(_IMPUTED_FLAG_TEMPLATE, [*_VALID_RANGES])}] IF name IS NOT NULL] AS filled_measures
FROM (SELECT station_id, unnest((SELECT list(DISTINCT ts) FROM own)) AS ts FROM stations)
LEFT JOIN own USING (station_id, ts) LEFT JOIN lent USING (station_id, ts)"""

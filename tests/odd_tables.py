"""Synthetic edge-case tables with nulls, NaNs, duplicates, ties, unusual plant IDs and a hot key."""

import random
from datetime import timedelta
from pathlib import Path

from sunfleet.columns import FEATURES, SOLAR_SOURCE, STATION_MEASURES
from sunfleet.sources.tables import FILES_SCHEMA, SCHEMAS
from tests.builders import (
    make_file_rows,
    hour,
    numbered,
    make_prepared_file,
    make_reading_line,
    sheet_row,
    make_station_file,
    make_plant_hours,
    make_workbook,
    write_table,
)

NAN = float("nan")
PLANTS = [
    "HOT",
    "A",
    "a",
    "A ",
    "A_II",
    'B/C "x" 100%=',
    "Ção's",
    "007",
    "",
    *(f"P{i}" for i in range(9)),
]
STATIONS = [f"S{i}" for i in range(12)]
MODEL_NAMES = ["decision_tree", "random_forest", "My Model"]


def _maybe_missing(rng: random.Random, value, missing_rate: float = 0.1):
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _make_generation_cells(rng: random.Random) -> list[dict]:
    rows = []
    for i, plant_id in enumerate([*PLANTS, None]):
        coordinates = {
            "P0": ("n/d", "1"),
            "P1": ("0", "0"),
            "P2": ("91", "0"),
        }.get(plant_id, (f"-{i},3", f"-4{i % 7}.1"))
        for hour_offset in range(-60, 60, 3):
            ts = hour(hour_offset + (9000 if plant_id == "P3" else 0))
            has_bad_hour = plant_id == "P4" and hour_offset % 12 == 0
            for _ in range(9 if plant_id == "HOT" else rng.choice([0, 1, 1, 1, 2])):
                rows.append(
                    {
                        "source_file": "book.xlsx",
                        "plant_id": plant_id,
                        "energy_source": rng.choice(
                            [SOLAR_SOURCE] * 12 + [None, "solar fotovoltaica"]
                        ),
                        "day_text": rng.choice(
                            [f"{ts:%Y-%m-%d %H:%M}", f" {ts.day}/{ts.month}/{ts.year}"]
                        ),
                        "hour_text": (
                            "7,0"
                            if has_bad_hour
                            else f"{ts.hour - rng.choice([0, 24])}.0"
                        ),
                        "generation_text": rng.choice(
                            [None, "", 'a;"b"\nc', "0", ",5", "1,25", "-2e-1", "7"]
                        ),
                        "lat_text": coordinates[0],
                        "lon_text": coordinates[1],
                        "received_at": ts + timedelta(days=rng.choice([0, 1, 8])),
                    }
                )
    rng.shuffle(rows)
    return numbered(rows)


def _make_station_headers(rng: random.Random) -> list[dict]:
    return [
        {
            "file_path": f"{year}/{i}.csv",
            "folder_year": year,
            "station_id": station_id,
            "lat_text": rng.choice([f"-{i // 2 * 3}"] * 5 + [None, "x"]),
            "lon_text": f"-{41 + i // 2 % 3},{year % 2}",
            "measure_names": rng.choice(
                [
                    None,
                    ["precipitation"],
                    ["radiation", None, "odd"],
                    list(STATION_MEASURES),
                ]
            ),
        }
        for i, station_id in enumerate([*STATIONS, "", None, "silent"])
        for year in (2023, 2022)
    ]


def weather_readings(rng: random.Random) -> list[dict]:
    rows = []
    for station_id in [*STATIONS, "unlisted"]:
        for hour_offset in range(0 if station_id in ("S2", "S7") else -60, 60, 3):
            for _ in range(rng.choice([0] + [1] * 7 + [2, 3])):
                measurements = {
                    name: _maybe_missing(rng, float(rng.randint(-1, 900)))
                    for name in STATION_MEASURES
                }
                rows.append(
                    {
                        "station_id": station_id,
                        "ts": rng.choice(
                            [hour(hour_offset)] * 30 + [None, hour(hour_offset + 0.5)]
                        ),
                        **measurements,
                        **({"radiation": 0.0} if station_id == "S4" else {}),
                        "received_at": hour(hour_offset)
                        + timedelta(days=rng.choice([0, 1, 7, 9])),
                    }
                )
    rows = numbered(rows, "reading_id")
    return rows + rng.sample(rows, 40)


def plant_hours(rng: random.Random) -> list[dict]:
    rows = [
        row
        for i, plant_id in enumerate(PLANTS[1:], start=1)
        for row in make_plant_hours(plant_id, i**2 // 3 + 1, 31)
    ]
    rows += [
        {**row, "generation": row["generation"] + meter}
        for row in make_plant_hours("HOT", 40)
        for meter in range(9)
    ]
    for row in rows:
        row |= {
            name: _maybe_missing(rng, row[name], 0.05)
            for name in ("generation", "radiation", "temperature")
        }
        row |= {
            "P1": {"humidity": None},
            "P2": {"radiation": NAN},
            "P3": {"generation": 2.5},
        }.get(row["plant_id"], {})
        if row["plant_id"] in ("P4", "P5") and rng.random() < 0.2:
            row |= rng.choice(
                [
                    {"humidity": 100.0},
                    {"humidity": 100.5, "radiation": -1.0},
                    {"ts": hour(0.25)},
                ]
            )
    rows += make_plant_hours("LONG", 10_000, 1)
    rng.shuffle(rows)
    return numbered(rows)


def scoring_rows(rng: random.Random) -> list[dict]:
    rows = [
        row
        for plant_id in [*PLANTS, *["HOT"] * 8]
        for row in make_plant_hours(plant_id, 12, 173)
    ]
    for row in rows:
        row |= {
            name: _maybe_missing(rng, row[name], 0.2)
            for name in ("generation", "radiation", "temperature", "humidity")
        }
        row |= {
            "batch_id": rng.randrange(3),
            "model_name": rng.choice([None, *MODEL_NAMES]),
            "received_at": hour(0),
        }
        row["ts"] = None if rng.random() < 0.05 else row["ts"]
    return numbered(rows)


def _tree(
    rng: random.Random, tree_id: int, node_id: int = 0, depth: int = 0
) -> list[dict]:
    is_split = depth < 4 and rng.random() < 0.8
    left, right = (7 * node_id + 5, 7 * node_id + 2) if is_split else (None, None)
    node_row = {
        "tree": tree_id,
        "node": node_id,
        "feature": rng.choice([*FEATURES, *FEATURES[:3] * 4]) if is_split else None,
        "threshold": rng.random() if is_split else None,
        "left_node": left,
        "right_node": right,
        "node_value": rng.random(),
        "weight": 2 ** (6 - depth),
        "impurity": rng.uniform(4 - depth, 5 - depth),
    }
    return [
        *(
            row
            for child in (left, right)
            if is_split
            for row in _tree(rng, tree_id, child, depth + 1)
        ),
        node_row,
    ]


def _make_stored_artifacts(rng: random.Random) -> tuple[list[dict], list[dict]]:
    scalers, models = [], []
    for plant_id in [*PLANTS, "LONG", "GONE"]:
        invalid_payloads = [] if plant_id in ("HOT", "LONG") else [None, []]
        for _ in range(rng.randint(0 if invalid_payloads else 1, 3)):
            upper_bounds = {"radiation": 2500.0, "temperature": 30.0, "humidity": 80.0}
            ranges = [
                {
                    "feature": name,
                    "lo": 0.0,
                    "hi": upper_bounds.get(name, rng.choice([0.0, 1.0])),
                    "mean": 20.0,
                }
                for name in rng.sample(FEATURES, len(FEATURES))
            ]
            metadata = {"plant_id": plant_id, "saved_at": hour(rng.randrange(2))}
            scalers.append(
                metadata | {"ranges": rng.choice([ranges] * 6 + invalid_payloads)}
            )
            for n_trees, name in enumerate(MODEL_NAMES, start=1):
                nodes = [
                    node
                    for tree_index in range(n_trees)
                    for node in _tree(rng, 3 * tree_index)
                ]
                models.append(
                    metadata
                    | {
                        "model_name": name,
                        "nodes": rng.choice([nodes] * 6 + invalid_payloads),
                    }
                )
    rng.shuffle(models)
    return numbered(scalers, "scaler_id"), numbered(models, "model_id")


def forecast_log(rng: random.Random, history: list[dict]) -> list[dict]:
    target_hours = [row for row in history if row["plant_id"] != "LONG"][:150] + [
        {"plant_id": "A", "ts": hour(-800)}
    ]
    rows = [
        {
            "plant_id": row["plant_id"],
            "model_name": rng.choice(MODEL_NAMES),
            "ts": row["ts"],
            "forecast": _maybe_missing(rng, rng.choice([2.5, rng.random()])),
            "issued_at": hour(rng.randrange(3)),
        }
        for row in target_hours
        for _ in range(4)
    ]
    rows = numbered(rows, "forecast_id")
    return rows + rng.sample(rows, 30)


def make_input_files() -> dict[str, dict[str, bytes]]:
    timestamps = [hour(hour_offset) for hour_offset in range(-30, 30)]
    readings = {
        year: [
            make_reading_line(ts, 100.5 * ts.hour, 20, 50)
            for ts in timestamps
            if ts.year == year
        ]
        for year in (2022, 2023)
    }
    return {
        "generation_books": {
            "one.xlsx": make_workbook(
                [
                    sheet_row(plant_id, ts)
                    for plant_id in PLANTS[:4]
                    for ts in timestamps
                ]
            ),
            "empty.xlsx": b"",
        },
        "station_files": {
            "2022/b.csv": make_station_file("S1", readings[2022], encoding="latin-1"),
            "2022/c.csv": make_station_file("S1", readings[2022][:3]),
            "2023/b.CSV": make_station_file(
                "S1", [*readings[2023], "", "2023/02/30;0000;1;1;1"], end="\n"
            ),
            "2023/far.csv": make_station_file("S2", readings[2023], lat="95"),
            "stray.csv": make_station_file("S3", readings[2023]),
        },
        "prepared_files": {
            "HOT_full.csv": b",GERACAO,radiation\n2023-01-01 00:00:00,1,2\n2023-01-01 00:00:00,,-3\nlater,1,1\n",
            "A_full_B_full.csv": b'Date,UMIDADE,RADIACAO\r\n2022-05-01 10:00:00,"101,5",9\r\n2022-05-01 11:00:00\r\n',
            "a_full.csv": b",GERACAO\n",
            "A_full.csv": b"\xff\x00",
        },
    }


def _make_files_with_extra_columns() -> dict[str, bytes]:
    rows = [
        row | {"late": 1 if i > 17 else "n/a", "same": "0,5"}
        for i, row in enumerate(make_plant_hours("own", 20))
    ]
    headers = {
        "generation": "GERACAO",
        "radiation": "radiation",
        "temperature": "T, °C",
        "humidity": "T, °C",
    }
    return {
        "_own_full.csv": make_prepared_file(
            rows[::-1], headers | {"late": "LATE", "same": "t, °c", "plant_id": ""}
        ),
        ".empty_full.csv": b"",
        "old/own_full.csv": make_prepared_file(rows, headers),
    }


def write_edge_case_tables(data_dir: Path, empty: bool = False) -> str:
    """Write all edge-case tables as Parquet and return the directory path. If `empty` is set, write only the schemas."""
    rng = random.Random(7)
    history = plant_hours(rng)
    scalers, models = _make_stored_artifacts(rng)
    tables = {
        "generation_cells": _make_generation_cells(rng),
        "station_headers": _make_station_headers(rng),
        "weather_readings": weather_readings(rng),
        "plant_hours": history,
        "scoring_rows": scoring_rows(rng),
        "stored_scalers": scalers,
        "stored_models": models,
        "forecast_log": forecast_log(rng, history),
        **{
            name: make_file_rows(contents)
            for name, contents in make_input_files().items()
        },
    }
    tables["history_files"] = tables["prepared_files"] + make_file_rows(
        _make_files_with_extra_columns()
    )
    for name, rows in tables.items():
        write_table(
            data_dir / f"{name}.parquet",
            SCHEMAS.get(name, FILES_SCHEMA),
            [] if empty else rows,
        )
    return str(data_dir)

"""Measures, features, keys and physical limits shared by all jobs."""

from typing import NamedTuple

WEATHER_FEATURES = ("radiation", "temperature", "humidity")
MONTH_FLAGS = {f"month_{month}": month for month in range(1, 13)}
FEATURES = (*WEATHER_FEATURES, *MONTH_FLAGS, "hour_cos")

# Missing values in these columns are mean-imputed; rows without radiation are dropped instead.
IMPUTED_MEASURES = ("temperature", "humidity")
REQUIRED_MEASURES = ("radiation", "generation")
MODEL_MEASURES = ("generation", *WEATHER_FEATURES)
PREPARED_MEASURES = (
    *WEATHER_FEATURES,
    "precipitation",
    "pressure",
    "dew_point",
    "wind_speed",
)
STATION_MEASURES = (*PREPARED_MEASURES, "wind_gust", "wind_direction")
# Zero rainfall does not indicate a faulty station, so precipitation is excluded from quality checks.
QUALITY_CHECKED_MEASURES = tuple(
    name for name in STATION_MEASURES if name != "precipitation"
)
HISTORY_VALUE_COLUMNS = ("generation", *PREPARED_MEASURES, "lat", "lon")
# Models ignore these unless training on extra columns is enabled (`further_columns`).
UNUSED_VALUE_COLUMNS = tuple(
    name for name in HISTORY_VALUE_COLUMNS if name not in MODEL_MEASURES
)
# Prefix for the feature names of extra columns, so they cannot collide with standard features.
COLUMN_PREFIX = "column:"

MODEL_KEY = ("plant_id", "model_name")

SOLAR_SOURCE = "Solar Fotovoltaica"
TREE_MODEL = "decision_tree"
FOREST_MODEL = "random_forest"
MIN_TRAINING_ROWS = 10_000


class Limit(NamedTuple):
    """An inclusive lower or upper bound on a measure's physical range."""

    measure: str
    side: str
    value: float

    @property
    def name(self) -> str:
        return f"{self.measure}_{self.side}"

    @property
    def issue(self) -> str:
        return "below_min" if self.side == "low" else "above_max"

    @property
    def crossed(self) -> str:
        """SQL predicate that is true if the value violates the bound, and null if the value is null."""
        return f"{self.measure} {'<' if self.side == 'low' else '>'} {self.value}"


# Radiation in kJ/m^2, temperature in degrees Celsius, humidity in % and generation in MWh.
PHYSICAL_LIMITS = (
    Limit("radiation", "low", 0),
    Limit("radiation", "high", 5000),
    Limit("temperature", "low", -50),
    Limit("temperature", "high", 60),
    Limit("humidity", "low", 0),
    Limit("humidity", "high", 100),
    Limit("generation", "low", 0),
)

"""Geodesic distances on the WGS-84 ellipsoid."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = 1 / (1 - FLATTENING) ** 2 - 1
_F = f"{FLATTENING}D"

# One iteration of Vincenty's inverse method (1975). Given `turn`, the longitude difference on the auxiliary sphere, it
# computes the arc between the points and refines `turn`. Each iteration reduces the error by a factor of about 300.
_VINCENTY_ITERATIONS = 4
_VINCENTY_STEP_EXPRS = (
    "hypot(cos_to * sin(turn), cos_from * sin_to - sin_from * cos_to * cos(turn)) AS sin_arc",
    "sin_from * sin_to + cos_from * cos_to * cos(turn) AS cos_arc",
    "atan2(sin_arc, cos_arc) AS arc",
    "if(sin_arc = 0, 0D, cos_from * cos_to * sin(turn) / sin_arc) AS sin_bearing",
    "1 - sin_bearing * sin_bearing AS tilt",
    "if(tilt <= 0, 0D, cos_arc - 2 * sin_from * sin_to / tilt) AS cos_middle",
    f"{_F} / 16 * tilt * (4 + {_F} * (4 - 3 * tilt)) AS drag",
    f"""lon_gap + (1 - drag) * {_F} * sin_bearing
        * (arc + drag * sin_arc * (cos_middle + drag * cos_arc * (2 * cos_middle * cos_middle - 1))) AS next_turn""",
)
_DISTANCE_EXPRS = (
    f"tilt * {_SECOND_ECCENTRICITY_SQUARED}D AS u2",
    "1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS stretch",
    "u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS bend",
    """bend * sin_arc * (cos_middle + bend / 4 * (cos_arc * (2 * cos_middle * cos_middle - 1)
        - bend / 6 * cos_middle * (4 * sin_arc * sin_arc - 3) * (4 * cos_middle * cos_middle - 3))) AS arc_excess""",
    f"{_POLAR_RADIUS_KM}D * stretch * (arc - arc_excess) AS length_km",
)
_CONVERGENCE_TOLERANCE = 1e-9

# Vincenty's method does not converge for nearly antipodal points. The fallback reflects the point farther from the
# equator into the southern hemisphere and traces a geodesic from it, at a trial `azimuth`, to the other point's
# latitude. The longitude spanned increases monotonically with the azimuth (Karney, "Algorithms for geodesics", 2013),
# so bisection always converges.
_BISECTION_ITERATIONS = 48
_BISECTION_STEP_EXPRS = (
    "greatest(abs(sin_from), abs(sin_to)) AS sin_start",
    "least(abs(sin_from), abs(sin_to)) * if(sin_from * sin_to > 0, -1, 1) AS sin_end",
    "sin(azimuth) * least(cos_from, cos_to) AS sin_bearing",
    "cos(azimuth) * least(cos_from, cos_to) AS north_start",
    "sqrt(north_start * north_start + (sin_start - sin_end) * (sin_start + sin_end)) AS north_end",
    "atan2(sin_end, north_end) + atan2(sin_start, north_start) AS arc",
    "cos(atan2(sin_end, north_end) - atan2(sin_start, north_start)) AS cos_middle",
    "atan2(sin_bearing * sin_end, north_end) + atan2(sin_bearing * sin_start, north_start) AS turn",
)


def _inline_aliases(expr: str, definitions: Sequence[str]) -> str:
    """Inline ``value AS alias`` definitions into an expression, since SQL lambdas cannot reference such aliases."""
    for value, alias in (
        definition.rsplit(" AS ", 1) for definition in reversed(definitions)
    ):
        expr = re.sub(rf"(?<![.\w]){alias}\b", f"({value})", expr)
    return expr


def _distance_by_bisection() -> str:
    fields = ("sin_bearing", "arc", "cos_middle", "turn")
    fields_sql = ", ".join(
        f"{_inline_aliases(name, _BISECTION_STEP_EXPRS)} AS {name}" for name in fields
    )
    aliases = [
        *(f"shot.{name} AS {name}" for name in fields),
        "sin(arc) AS sin_arc",
        "cos(arc) AS cos_arc",
    ]
    series = [
        step
        for step in _VINCENTY_STEP_EXPRS
        if step.endswith(("tilt", "drag", "next_turn"))
    ]

    def evaluate_at(azimuth: str, expr: str) -> str:
        geodesics = f"transform(array({azimuth}), azimuth -> struct({fields_sql}))"
        return f"transform({geodesics}, shot -> {_inline_aliases(expr, [*aliases, *series, *_DISTANCE_EXPRS])})[0]"

    mid = "low + pi() / pow(2, step)"
    # Correct for the residual longitude error of the final azimuth using Clairaut's relation.
    length = f"length_km + (next_turn - turn) * sin_bearing * {EQUATORIAL_RADIUS_KM}D"
    return f"""aggregate(sequence(1, {_BISECTION_ITERATIONS}), 0D,
        (low, step) -> if({evaluate_at(mid, "next_turn > turn")}, {mid}, low), low -> {evaluate_at("low", length)})"""


def is_valid_coordinate(lat: str, lon: str) -> str:
    return f"abs({lat}) <= 90 AND abs({lon}) <= 180"


def _reduced_latitude(lat: str) -> str:
    return f"atan((1 - {_F}) * tan(radians({lat})))"


def unit_vector(lat: str, lon: str) -> list[str]:
    """Return expressions for a point's x, y and z coordinates on the auxiliary sphere.

    The ellipsoid is that sphere scaled along the polar axis, so the distance between two points, in equatorial
    radii, lies between ``1 - FLATTENING`` and 1 times the angle between their vectors.
    """
    reduced_lat = _reduced_latitude(lat)
    return [
        f"cos({reduced_lat}) * cos(radians({lon})) AS x",
        f"cos({reduced_lat}) * sin(radians({lon})) AS y",
        f"sin({reduced_lat}) AS z",
    ]


def with_distance_km(
    pairs_df: DataFrame, origin: tuple[str, str], target: tuple[str, str]
) -> DataFrame:
    """Add `distance_km`, the geodesic distance between two (lat, lon) column pairs.

    Accurate to a millimeter at continental distances and to a centimeter globally.
    """
    lon_diff = f"abs({origin[1]} - {target[1]})"
    invariant_cols = (
        *pairs_df.columns,
        "sin_from",
        "cos_from",
        "sin_to",
        "cos_to",
        "lon_gap",
    )
    df = pairs_df.selectExpr(
        "*",
        f"sin({_reduced_latitude(origin[0])}) AS sin_from",
        f"cos({_reduced_latitude(origin[0])}) AS cos_from",
        f"sin({_reduced_latitude(target[0])}) AS sin_to",
        f"cos({_reduced_latitude(target[0])}) AS cos_to",
        f"radians(least({lon_diff}, 360 - {lon_diff})) AS lon_gap",
    ).selectExpr("*", "lon_gap AS next_turn")
    for _ in range(_VINCENTY_ITERATIONS):
        df = df.selectExpr(*invariant_cols, "next_turn AS turn").selectExpr(
            *invariant_cols, "turn", *_VINCENTY_STEP_EXPRS
        )
    needs_bisection = (
        f"abs(next_turn - turn) > {_CONVERGENCE_TOLERANCE} OR cos_arc < -0.999"
    )
    distance = f"round(if({needs_bisection}, {_distance_by_bisection()}, length_km), 9) AS distance_km"
    return df.selectExpr("*", *_DISTANCE_EXPRS).selectExpr(*pairs_df.columns, distance)

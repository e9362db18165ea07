"""Compute connected components and group plants that share stations."""

from pyspark.sql import DataFrame

from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize


def _distinct_edges(edges: DataFrame) -> Lookup:
    return Lookup.of(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def with_connected_components(
    vertices: DataFrame, vertex_col: str, edges: DataFrame
) -> DataFrame:
    """Add a `component` label for each vertex in `vertex_col`, given undirected edges (`a`, `b`).

    Each component is labeled with one of its vertices. Every iteration contracts each vertex into its minimum
    neighbor, alternating between ordering by value, which collapses a star in one step, and by a reseeded hash.
    Hash ordering shrinks any graph by a constant factor, so even a long chain takes a logarithmic number of
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    remaining_edges = _distinct_edges(edges)
    while remaining_edges.n_rows:
        priority = f"xxhash64({len(mappings)}, {{0}})" if len(mappings) % 2 else "0"
        endpoints = ", ".join(
            f"struct({priority.format(endpoint)} AS draw, {endpoint} AS vertex)"
            for endpoint in "ab"
        )
        candidates_df = remaining_edges.table.selectExpr(
            "explode(array(a, b)) AS vertex", f"least({endpoints}) AS offer"
        )
        mappings.append(
            Lookup.of(
                summarize(candidates_df, ["vertex"], "min(offer).vertex AS leader")
            )
        )
        contracted_df = remaining_edges.table
        for endpoint in "ab":
            contracted_df = _relabel_vertices(contracted_df, endpoint, mappings[-1])
        remaining_edges = _distinct_edges(contracted_df)

    labeled_df = vertices.selectExpr("*", f"{vertex_col} AS component")
    for mapping in mappings:
        labeled_df = _relabel_vertices(labeled_df, "component", mapping)
    return labeled_df


def _relabel_vertices(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each vertex in `column` with its `leader` from `mapping`, if it has one."""
    # A salted join scans its input twice, so materialize it to keep chained joins from multiplying the scans.
    df = df if mapping.is_small else materialize(df)
    joined_df = mapping.select(f"vertex AS {column}", "leader").attach(
        df, [column], "left"
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({column}, leader)", f"coalesce(leader, {column}) AS {column}"
    )


def group_by_shared_stations(candidates: Lookup) -> DataFrame:
    """Group plants that are transitively connected by shared stations.

    Return each plant's `group_id` (the lowest plant ID in its group) and the group's plant and station counts.
    """
    nearest_station = (
        "first(station_id) OVER (PARTITION BY plant_id ORDER BY station_rank)"
    )
    edges_df = candidates.table.selectExpr(f"{nearest_station} AS a", "station_id AS b")
    components = Lookup.of(
        with_connected_components(
            candidates.table.select("station_id").distinct(), "station_id", edges_df
        )
    )

    members_df = components.attach(
        candidates.table.where("station_rank = 0"), ["station_id"]
    )
    plant_counts_df = summarize(
        members_df, ["component"], "min(plant_id) AS group_id", "count(*) AS n_plants"
    )
    groups = Lookup.of(
        plant_counts_df.join(
            summarize(components.table, ["component"], "count(*) AS n_stations"),
            "component",
        )
    )
    return groups.attach(members_df, ["component"]).selectExpr(
        "plant_id", "group_id", "n_plants", "n_stations"
    )

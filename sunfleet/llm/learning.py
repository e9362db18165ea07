"""Shared classifier training utilities: bounded sampling and gradient descent."""

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    create_map,
    expr,
    floor,
    lit,
    log2,
    row_number,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

_BINS_PER_DOUBLING = 32


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, stratum: str = "0"
) -> DataFrame:
    """Sample at most `max_rows` rows for each value of the SQL expression `stratum`, based on a hash of `key`.

    Rows are binned by the logarithm of the hash, and whole bins are included while they fit. Only the boundary bin is
    ranked, to fill the remaining quota. Each stratum therefore yields `max_rows` rows, or all its rows if it has fewer,
    even when they share a key. The sample is independent of row order and partitioning. `stratum` must have low
    cardinality, and rows where it is null are excluded.
    """
    hash_col = expr(f"shiftrightunsigned(xxhash64({key}), 1)")
    bin_col = floor(_BINS_PER_DOUBLING * log2(hash_col + 1.0))
    stratum_col = expr(stratum).cast("string")
    running_counts = Counter()
    last_full_bins = {}
    boundary_bins = {}
    quotas = {}
    for histogram_row in sorted(
        df.where(stratum_col.isNotNull())
        .groupBy(stratum_col, bin_col)
        .count()
        .collect()
    ):
        stratum_value, bin_id, n_rows = histogram_row
        if running_counts[stratum_value] + n_rows <= max_rows:
            last_full_bins[stratum_value] = bin_id
        elif running_counts[stratum_value] < max_rows:
            boundary_bins[stratum_value], quotas[stratum_value] = (
                bin_id,
                max_rows - running_counts[stratum_value],
            )
        running_counts[stratum_value] += n_rows

    def lookup_by_stratum(mapping: dict[str, int]) -> Column:
        return try_element_at(
            create_map(*(lit(item) for entry in mapping.items() for item in entry)),
            stratum_col,
        )

    full_bins_df = (
        df.where(bin_col <= lookup_by_stratum(last_full_bins))
        if last_full_bins
        else df.limit(0)
    )
    if not quotas:
        return full_bins_df
    boundary_df = df.where(bin_col == lookup_by_stratum(boundary_bins)).select(
        struct("*").alias("row"),
        stratum_col.alias("name"),
        hash_col.alias("draw"),
        lookup_by_stratum(quotas).alias("quota"),
    )
    window = Window.partitionBy("name").orderBy("draw", xxhash64(to_json("row")))
    # A literal rank limit lets Spark prune a large bin within each task, before the shuffle.
    ranked_df = boundary_df.withColumn("place", row_number().over(window)).where(
        f"place <= {max(quotas.values())}"
    )
    return full_bins_df.union(ranked_df.where("place <= quota").select("row.*"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay to zero, clipping parameters at `lower_bound`."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / n_steps) * direction, lower_bound
        )
    return params

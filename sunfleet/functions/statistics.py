"""Aggregate expressions for summary statistics and regression metrics."""

METRICS = ("mae", "mse", "rmse", "r2")


def clamped_mean(expr: str) -> str:
    """Return the mean clamped to [min, max], so rounding error cannot add variance to a constant series."""
    return f"least(greatest(avg({expr}), min({expr})), max({expr}))"


def population_variance(expr: str) -> str:
    """Return the population variance, which is exactly 0 for a constant series."""
    return f"if(min({expr}) = max({expr}), 0D, var_pop({expr}))"


def r_squared(n_rows: str, mse: str, variance: str, rmse_tolerance: float = 0.0) -> str:
    """Return ``1 - SSE/SST``, or null for fewer than two rows.

    A constant target scores 1 if the fit is exact and 0 otherwise. An RMSE below `rmse_tolerance` also counts as exact.
    """
    return f"""CASE
        WHEN {n_rows} < 2 THEN NULL
        WHEN {variance} > 0 THEN 1 - {mse} / {variance}
        WHEN {mse} = 0 OR sqrt({mse}) < {rmse_tolerance}D THEN 1D
        ELSE 0D END"""


def regression_metrics(
    actual: str, predicted: str, *metrics: str, rmse_tolerance: float = 0.0
) -> list[str]:
    """Return aliased aggregate expressions for the given metrics, defaulting to all of `METRICS`."""
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    metric_exprs = {
        "mae": f"avg(abs{error})",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": r_squared("count(*)", mse, population_variance(actual), rmse_tolerance),
    }
    return [f"{metric_exprs[metric]} AS {metric}" for metric in metrics or METRICS]

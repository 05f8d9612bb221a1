"""Ordinary least squares for many groups at once, using a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starloom.functions.sql_text import identifier

# A standard deviation below this fraction of the mean, or a variance below this fraction of its
# value before elimination, is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-12

# Gauss-Jordan elimination of the covariance matrix, with the target in the last row and column.
# The slopes end up in the last column and the residual variance in the bottom-right entry. Constant
# features and those collinear with earlier ones get a slope of 0, which does not affect predictions.
_ELIMINATION_SQL = f"""
    aggregate(sequence(0, size(means) - 2), covariances, (matrix, p) ->
        transform(matrix, (row, r) -> CASE
            WHEN NOT varies[p] OR matrix[p][p] <= {_SINGULARITY_TOLERANCE}D * covariances[p][p]
                THEN if(r = p, transform(row, cell -> 0D), row)
            WHEN r = p THEN transform(row, cell -> cell / matrix[p][p])
            ELSE zip_with(row, matrix[p], (cell, above) -> cell - row[p] * above / matrix[p][p])
        END))"""


def fit_least_squares(
    df: DataFrame, group_by: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Return `observations`, `intercept`, `slopes` and `r_squared` for each group's complete rows.

    Each group is aggregated to one row of means and covariances, which is then solved in SQL.
    `r_squared` is null if the target is constant.
    """
    variables = [identifier(name) for name in (*features, target)]
    target_idx = len(features)

    def covariance_row_sql(variable: str) -> str:
        pairs = (sorted((variable, other)) for other in variables)
        return f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})"

    has_variance = f"sqrt(covariances[v][v]) > {_SINGULARITY_TOLERANCE}D * abs(mean)"
    slopes_dot_means = "aggregate(transform(slopes, (slope, v) -> slope * means[v]), 0D, (a, b) -> a + b)"
    unexplained_ratio = (
        f"solved[{target_idx}][{target_idx}] / covariances[{target_idx}][{target_idx}]"
    )
    return (
        df.dropna(subset=[*features, target])
        .groupBy(*group_by)
        .agg(
            expr("count(*) AS observations"),
            expr(f"array({', '.join(f'avg({name})' for name in variables)}) AS means"),
            expr(
                f"array({', '.join(map(covariance_row_sql, variables))}) AS covariances"
            ),
        )
        .selectExpr("*", f"transform(means, (mean, v) -> {has_variance}) AS varies")
        .selectExpr("*", f"{_ELIMINATION_SQL} AS solved")
        .selectExpr(
            "*",
            f"transform(slice(solved, 1, {target_idx}), row -> row[{target_idx}]) AS slopes",
        )
        .selectExpr(
            *group_by,
            "observations",
            f"means[{target_idx}] - {slopes_dot_means} AS intercept",
            "slopes",
            f"if(varies[{target_idx}], 1 - {unexplained_ratio}, NULL) AS r_squared",
        )
    )


def fitted_value(features: Sequence[str]) -> Column:
    """Return the prediction for rows joined to their fit; null if the fit or a feature is missing."""
    terms = (
        f"slopes[{index}] * {identifier(name)}" for index, name in enumerate(features)
    )
    return expr(" + ".join(["intercept", *terms]))

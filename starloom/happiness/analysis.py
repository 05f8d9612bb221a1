"""Analyses of the cleaned happiness scores. Each analysis scans its input more than once."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starloom.happiness.scores import FACTORS, KEY, YEARS
from starloom.operators.columns import literal_table
from starloom.operators.joins import LookupTable, lookup
from starloom.operators.order_statistics import (
    Distribution,
    with_outlier_side,
    with_rank,
)
from starloom.operators.regression import fit_least_squares, fitted_value
from starloom.operators.scaling import with_min_max_scaled
from starloom.sources.stored import write_table

MIN_FITTED_COUNTRIES = 30


def unpivot_metrics(scores: DataFrame) -> DataFrame:
    """Unpivot the score and factors to one row per year, country and metric, dropping nulls."""
    return scores.unpivot(KEY, ["score", *FACTORS], "metric", "value").filter(
        "value IS NOT NULL"
    )


def normalize_metrics(scores: DataFrame) -> DataFrame:
    """Min-max scale each metric to [0, 1], both within its year and across all years."""
    scaled_by_year = with_min_max_scaled(
        unpivot_metrics(scores), ["year", "metric"], "value", "normalized"
    )
    return with_min_max_scaled(
        scaled_by_year, ["metric"], "value", "normalized_all_years"
    )


def flag_metric_outliers(scores: DataFrame) -> DataFrame:
    """Flag outliers per metric and year using interquartile range (IQR) bounds."""
    flagged = with_outlier_side(unpivot_metrics(scores), ["year", "metric"], "value")
    return flagged.selectExpr(*KEY, "metric", "value", "q1", "q3", "side AS verdict")


def compute_rank_change(
    scores: DataFrame, start_year: int = YEARS[0], end_year: int = YEARS[1]
) -> DataFrame:
    """Return each country's score and rank in two years, and the changes between them."""
    ranked = with_rank(
        scores.filter(col("year").isin(start_year, end_year)), ["year"], "score", "rank"
    )
    pivot_columns = {
        f"{c}_{year}": (c, year)
        for c, year in product(("score", "rank"), (start_year, end_year))
    }
    return (
        ranked.groupBy("country")
        .agg(
            *(
                expr(f"max(if(year = {year}, {c}, NULL)) AS {name}")
                for name, (c, year) in pivot_columns.items()
            )
        )
        .selectExpr(
            "country",
            f"CASE WHEN score_{start_year} IS NULL THEN 'entered' "
            f"WHEN score_{end_year} IS NULL THEN 'left' ELSE 'both' END AS status",
            *pivot_columns,
            f"score_{end_year} - score_{start_year} AS score_change",
            f"rank_{start_year} - rank_{end_year} AS places_gained",
        )
    )


def compute_factor_correlations(
    scores: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Compute Pearson and Spearman correlations between each factor and the score, per year."""
    group_keys = ["year", "factor"]
    pairs = scores.unpivot(["year", "score"], FACTORS, "factor", "value").filter(
        "value IS NOT NULL"
    )
    unpivoted = pairs.unpivot(group_keys, ["value", "score"], "side", "figure")
    ranks = Distribution(unpivoted, [*group_keys, "side"], "figure").mean_ranks("rank")
    ranks = LookupTable(ranks, [*group_keys, "side", "figure"])
    for column in ("value", "score"):
        keyed_pairs = pairs.withColumns({"side": lit(column), "figure": col(column)})
        pairs = ranks.join(keyed_pairs).withColumnRenamed("rank", f"{column}_rank")

    def build_correlation_sql(x: str, y: str) -> str:
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        coefficient = (
            f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        return f"if({both_vary}, {coefficient}, NULL)"

    correlations = pairs.groupBy(*group_keys).agg(
        expr("count(*) AS countries"),
        expr(f"{build_correlation_sql('value', 'score')} AS pearson"),
        expr(f"{build_correlation_sql('value_rank', 'score_rank')} AS spearman"),
    )
    all_groups = literal_table(
        scores.sparkSession, product(years, FACTORS), "year int, factor string"
    )
    return all_groups.join(correlations, group_keys, "left").fillna(0, ["countries"])


def predict_scores(scores: DataFrame, folder: str) -> DataFrame:
    """Fit a six-factor model per year, save its coefficients, and return actual and fitted scores."""
    models = fit_least_squares(scores, ["year"], "score", FACTORS)
    coefficients_table = write_table(
        models.withColumn("factors", lit(FACTORS)), f"{folder}/coefficients"
    )
    is_valid_fit = f"observations >= {MIN_FITTED_COUNTRIES} AND r_squared IS NOT NULL"
    return lookup(
        scores,
        coefficients_table.read(scores.sparkSession).filter(is_valid_fit),
        ["year"],
    ).select(*KEY, "score", fitted_value(FACTORS).alias("expected_score"), "r_squared")

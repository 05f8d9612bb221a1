"""Jobs that process the yearly happiness tables in `data_dir`.

Output is written under `out_dir`, or by default under a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.happiness import analysis, etl
from starloom.happiness.scores import read_years, scores
from starloom.workspace import checkpoint, resolve_output_folder


def happiness_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest, clean, transform and load the yearly tables, and return facts joined to dimensions.

    This is the feed's main pipeline. There is one fact row per country and year, with the score
    scaled, ranked and checked for outliers within its year.
    """
    results = etl.run(
        spark,
        lambda: read_years(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )
    tables = results["load"].tables
    facts = tables["fact_happiness"].read(spark)
    # Spark has size statistics for written tables and broadcasts small ones automatically.
    for dimension in ("country", "year"):
        facts = facts.join(tables[f"dim_{dimension}"].read(spark), f"{dimension}_id")
    return facts.select("country_id", "year_id", "country", "year", *etl.FACT_MEASURES)


def happiness_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per year and country with standardized column names.

    Headers vary by year and countries can be duplicated; the first row with a score is kept.
    """
    result = etl.clean_stage(
        read_years(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return result.tables["cleaned"].read(spark)


def happiness_normalize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the score and every factor to [0, 1].

    Units differ between years. Each value is scaled within its year and also across both years.
    """
    return analysis.normalize_metrics(_load_scores(spark, data_dir))


def happiness_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in the score and every factor within each year.

    Values more than 1.5 * IQR outside the quartiles are flagged `low` or `high` but not dropped.
    """
    return analysis.flag_metric_outliers(_load_scores(spark, data_dir))


def happiness_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's score and rank between the two years.

    Countries present in only one year get the status `entered` or `left`.
    """
    return analysis.compute_rank_change(_load_scores(spark, data_dir))


def happiness_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each factor and the score.

    Spearman's coefficient is reported alongside Pearson's because it is robust to outliers.
    """
    return analysis.compute_factor_correlations(_load_scores(spark, data_dir))


def happiness_score_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress each year's scores on the six factors.

    The residual, `score` minus `expected_score`, shows which countries are happier than predicted.
    """
    return analysis.predict_scores(
        _load_scores(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(scores(read_years(spark, data_dir)))

"""Jobs that combine the epidemic and happiness tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from starloom.countries import identity
from starloom.epidemic.panel import build_panel
from starloom.happiness.scores import read_years
from starloom.sources.tables import read_table


def country_dim_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conformed country dimension for the epidemic and happiness feeds.

    Names are normalized for case, whitespace and Unicode form. The feeds have no common country
    code, so this dimension is needed to query their star schemas together.
    """
    reports_df = read_table(spark, data_dir, "epidemic_daily")
    return identity.build_conformed_dimension(reports_df, read_years(spark, data_dir))


def country_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster variant and misspelled country names.

    Names one edit apart are linked. Each connected component is labeled with its first name.
    """
    reports_df = read_table(spark, data_dir, "epidemic_daily")
    return identity.cluster_similar_names(
        identity.get_name_variants(reports_df, read_years(spark, data_dir))
    )


def happiness_epidemic_bands(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Compare epidemic death rates across bands of one year's happiness score.

    Countries are joined on normalized name. Those without a score are grouped under a null band.
    """
    raw_scores_df = read_table(spark, data_dir, f"happiness_raw_{year}")
    panel_df = build_panel(read_table(spark, data_dir, "epidemic_daily"))
    return identity.deaths_by_score_band(panel_df, raw_scores_df)

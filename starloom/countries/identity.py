"""Match countries by name across feeds that have no common country code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions import cells
from starloom.functions.names import normalize_name
from starloom.functions.ratios import per_million
from starloom.happiness.scores import IS_USABLE, harmonized, under_common_names
from starloom.operators.dedup import keep_first, keep_last
from starloom.operators.dimensions import build_dimension_by_key
from starloom.operators.graphs import connected_components
from starloom.operators.joins import join_null_safe, lookup
from starloom.operators.numbering import add_row_numbers
from starloom.operators.order_statistics import exact_quantiles
from starloom.operators.similarity import build_one_edit_edges
from starloom.sources.tables import ROW_ID
from starloom.workspace import checkpoint


def get_name_variants(
    reports_df: DataFrame, raw_by_year: Mapping[int, DataFrame]
) -> DataFrame:
    """Return each distinct trimmed `name` with per-source row counts, ISO code and `name_key`."""
    epidemic_df = reports_df.select(
        cells.trim_to_null("location"), cells.present("iso_code")
    )
    happiness_df = harmonized(raw_by_year).selectExpr("country AS name", "year")
    return (
        epidemic_df.toDF("name", "iso_code")
        .unionByName(happiness_df, allowMissingColumns=True)
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            expr("count(*) AS all_rows"),
            expr("min(iso_code) AS iso_code"),
            expr("count_if(year IS NULL) AS epidemic_rows"),
            *(expr(f"count_if(year = {year}) AS rows_{year}") for year in raw_by_year),
        )
        .withColumn("name_key", normalize_name("name"))
    )


def build_conformed_dimension(
    reports_df: DataFrame, raw_by_year: Mapping[int, DataFrame]
) -> DataFrame:
    """Build one country row per `name_key`, with its most frequent spelling as the display name."""
    count_cols = ["epidemic_rows", *(f"rows_{year}" for year in raw_by_year)]
    countries_df = (
        get_name_variants(reports_df, raw_by_year)
        .groupBy("name_key")
        .agg(
            expr("min_by(name, (-all_rows, name)) AS display_name"),
            expr("min(iso_code) AS iso_code"),
            *(expr(f"sum({name}) AS {name}") for name in count_cols),
        )
    )
    dim_df = add_row_numbers(countries_df, ["name_key"], "country_id")
    return dim_df.select(
        "name_key", "country_id", "display_name", "iso_code", *count_cols
    )


def cluster_similar_names(names_df: DataFrame) -> DataFrame:
    """Find connected components of `name_key`s one edit apart and label each by its first key."""
    nodes_df = build_dimension_by_key(names_df, ["name_key"], "node").table
    components_df = connected_components(
        build_one_edit_edges(nodes_df, "node", "name_key")
    )
    clusters_df = (
        components_df.groupBy("root")
        .agg(expr("count(*) + 1 AS cluster_size"))
        .join(nodes_df.toDF("root", "cluster_key"), "root")
    )
    members_df = nodes_df.join(components_df, "node", "left").selectExpr(
        "name_key", "coalesce(root, node) AS root"
    )
    return lookup(members_df, clusters_df, ["root"]).selectExpr(
        "name_key",
        "coalesce(cluster_key, name_key) AS cluster_key",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def deaths_by_score_band(panel_df: DataFrame, raw_scores_df: DataFrame) -> DataFrame:
    """Aggregate country death rates by score band, the floor of one year's happiness score."""
    valid_df = panel_df.filter(
        "location IS NOT NULL AND total_deaths IS NOT NULL AND population > 0"
    )
    latest_df = keep_last(valid_df, ["iso_code"], ["date"])
    latest_df = latest_df.withColumn("name_key", normalize_name("location"))
    scores_df = (
        under_common_names(raw_scores_df)
        .withColumns(
            {"country": cells.present("country"), "score": cells.number("score")}
        )
        .filter(IS_USABLE)
        .select(
            normalize_name("country").alias("name_key"),
            ROW_ID,
            expr("floor(score) AS score_band"),
        )
    )
    bands_df = keep_first(scores_df, ["name_key"], [ROW_ID]).drop(ROW_ID)
    death_rate = per_million("total_deaths", "population")
    countries_df = checkpoint(
        lookup(latest_df, bands_df, ["name_key"]).select(
            "score_band", "total_deaths", "population", death_rate.alias("rate")
        )
    )
    totals_df = countries_df.groupBy("score_band").agg(
        expr("sum(total_deaths) AS total_deaths"), expr("sum(population) AS population")
    )
    medians_df = exact_quantiles(
        countries_df, ["score_band"], "rate", {"median_deaths_per_million": 0.5}
    )
    return join_null_safe(totals_df, medians_df, ["score_band"]).select(
        "score_band",
        expr("observations AS countries"),
        death_rate.alias("deaths_per_million"),
        "median_deaths_per_million",
    )

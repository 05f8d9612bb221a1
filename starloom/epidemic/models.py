"""Short-term case forecasting and curve clustering for the epidemic panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from starloom.epidemic.panel import with_rolling_averages
from starloom.functions.clock import period_start
from starloom.operators.columns import literal_table
from starloom.operators.joins import lookup
from starloom.operators.kmeans import fit_k_means
from starloom.sources.stored import write_table
from starloom.workspace import checkpoint_with_metrics


def forecast_cases(
    panel_df: DataFrame,
    history_days: int = 28,
    min_points: int = 7,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each country's 7-day case average with a log-linear fit to its recent history."""
    return (
        with_rolling_averages(panel_df)
        .withColumn("last_date", F.max("date").over(Window.partitionBy("iso_code")))
        .withColumn("day", datediff("date", "last_date"))
        .filter(f"day > {-history_days} AND new_cases_avg7 > 0")
        .groupBy("iso_code", "last_date")
        .agg(
            expr("int(count(*)) AS points"),
            expr("regr_slope(ln(new_cases_avg7), day) AS slope"),
            expr("regr_intercept(ln(new_cases_avg7), day) AS level"),
        )
        .filter(col("points") >= min_points)
        .withColumn("day", expr(f"explode(sequence(1, {horizon_days}))"))
        .selectExpr(
            "iso_code",
            "date_add(last_date, day) AS forecast_date",
            "points",
            "exp(slope) AS daily_growth_factor",
            "exp(level + slope * day) AS predicted_cases",
        )
    )


def cluster_case_curves(
    panel_df: DataFrame, output_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Run k-means on each country's weekly case shares and write the centroids to `output_dir`.

    Curves are sparse vectors, so an outlier date adds a dimension at no cost to other countries.
    """
    spark = panel_df.sparkSession
    weekly_df, metrics = checkpoint_with_metrics(
        panel_df.filter("new_cases > 0")
        .groupBy("iso_code", period_start("date", "week").alias("week_start"))
        .agg(expr("sum(new_cases) AS cases")),
        weeks="sort_array(collect_set(week_start))",
    )
    week_index_df = literal_table(
        spark, enumerate(metrics["weeks"]), "axis int, week_start date"
    )
    curves_df = (
        lookup(weekly_df, week_index_df, ["week_start"])
        .groupBy("iso_code")
        .agg(
            expr("sum(cases) AS cases"),
            expr("sort_array(collect_list((axis, cases))) AS weeks"),
        )
        .selectExpr(
            "iso_code",
            "cases",
            "weeks.axis AS axes",
            "transform(weeks, week -> week.cases / cases) AS values",
        )
    )
    model = fit_k_means(curves_df, num_clusters)
    centroid_rows = [
        (cluster, week, share)
        for cluster, centroid in enumerate(model.means.tolist(), start=1)
        for week, share in zip(metrics["weeks"], centroid)
    ]
    centroids_df = literal_table(
        spark, centroid_rows, "cluster int, week_start date, share double"
    )
    write_table(centroids_df, f"{output_dir}/mean_curves")
    return curves_df.withColumn("member", model.membership()).selectExpr(
        "iso_code", "cases", "member.group AS cluster", "member.squared_distance"
    )

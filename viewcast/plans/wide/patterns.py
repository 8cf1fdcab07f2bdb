"""Traffic patterns shared across pages: common factors, similarity and clustering."""

from pyspark.sql import DataFrame, SparkSession

from viewcast.operators import clustering, factors, similarity, traffic
from viewcast.sources.tables import read_wide
from viewcast.sources.workspace import new_temp_path, save


def common_daily_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily factors that explain the most variance in ln(1 + views) across all pages."""
    return factors.daily_factors(read_wide(spark, data_dir))


def similar_traffic_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, find the three pages in the same language with the most correlated traffic."""
    return similarity.find_similar_pages(
        traffic.filter_languages(read_wide(spark, data_dir))
    )


def page_shape_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign pages to five clusters by weekday profile, and write cluster sizes and mean profiles to ``clusters``."""
    assignments_df, clusters_df = clustering.cluster_profiles(
        clustering.weekday_profiles(read_wide(spark, data_dir))
    )
    save(
        clusters_df.coalesce(1), f"{out_dir or new_temp_path(spark, 'shapes')}/clusters"
    )
    return assignments_df

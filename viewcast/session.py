"""Recommended Spark configuration and helpers for reading settings from any SparkSession."""

from pyspark.sql import SparkSession

from viewcast.functions.page_keys import DEFAULT_SITE

SITE_CONFIG_KEY = "spark.viewcast.site"
SPARK_CONFIG = {
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch of 4,096 rows of the wide table does not fit into the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Use a larger codegen cache because jobs in a run share much of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session_builder(app_name: str = "viewcast") -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)


def get_site(spark: SparkSession) -> str:
    """Return the session's configured host name, which follows the language code in page keys."""
    return spark.conf.get(SITE_CONFIG_KEY, DEFAULT_SITE)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, at least one per core. Local mode defaults to one per core."""
    shuffle_config_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(shuffle_config_key, "1")
        if is_local(spark)
        else spark.conf.get(shuffle_config_key)
    )
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
    )
    return max(
        int(shuffle_partitions),
        int(aqe_partitions),
        spark.sparkContext.defaultParallelism,
    )

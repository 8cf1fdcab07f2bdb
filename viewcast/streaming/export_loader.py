"""Ingest wide CSV export files as they arrive in a landing directory."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators import export_parsing
from viewcast.sources import export
from viewcast.sources.stored import StoredTable
from viewcast.sources.workspace import run_concurrently
from viewcast.streaming.job import MAX_FILES_PER_BATCH, StreamJob

PAGES_SCHEMA = "file_name string, page string, views array<double>"
QUARANTINE_SCHEMA = "file_name string, reason string, line_text string"
LEDGER_SCHEMA = (
    "file_name string, n_good bigint, n_bad bigint, n_null bigint, total_views double"
)


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from files in ``folder`` and its subdirectories. Files must be added atomically."""
    reader = spark.readStream.schema("value string")
    reader.option("maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH))
    return export.add_file_metadata(reader.text(folder, recursiveFileLookup=True))


class ExportLoader(StreamJob):
    """Append valid lines to ``pages`` and invalid ones to ``quarantine``, and record per-file statistics in ``ledger``.

    If a file's header does not match ``days``, all its lines are quarantined with the reason ``wrong_header``.
    """

    def __init__(self, spark: SparkSession, folder: str, days: Sequence[date]):
        super().__init__(spark, folder)
        self.days = tuple(days)
        self.pages = StoredTable(spark, f"{folder}/pages", PAGES_SCHEMA)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.ledger = StoredTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = export.check_headers(batch_df, self.days).selectExpr(
            "*", "IF(header_ok, NULL, line_text) AS refused"
        )
        parsed_df = export_parsing.parse_export(
            export.Export(lines_df, self.days)
        ).selectExpr(
            "file_name",
            "page",
            "IF(header_ok, views, NULL) AS views",
            "IF(refused != '', 'wrong_header', reason) AS reason",
            "nvl(refused, line_text) AS line_text",
        )
        try:
            parsed_df.persist()
            run_concurrently(
                self.spark,
                partial(self.pages.add, batch_id, parsed_df.filter(F.isnull("reason"))),
                partial(
                    self.quarantine.add,
                    batch_id,
                    parsed_df.filter("reason != 'empty_line'"),
                ),
            )
            # Record a file in the ledger only after its lines have been written.
            self.ledger.add(batch_id, export_parsing.summarise_files(parsed_df))
        finally:
            parsed_df.unpersist()

    def read(self) -> DataFrame:
        ledger_df = self.ledger.read()
        return ledger_df.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in ledger_df.columns[1:])
        )

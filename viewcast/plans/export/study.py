"""End-to-end pipeline from a directory of CSV files to language trends and forecast accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions.page_keys import REPORTED_LANGUAGES, STUDIED_LANGUAGES
from viewcast.operators import export_parsing, profiling, rankings, traffic
from viewcast.operators.series import HOLDOUT_DAYS
from viewcast.plans.export.loading import export_files
from viewcast.plans.languages.study import LanguageStudy
from viewcast.sources import export
from viewcast.sources.tables import read_table
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import new_temp_path, publish_reports


def export_language_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return mean daily views per page by language, with chart labels. Also writes the ``summarise_export`` reports."""
    study = summarise_export(
        spark,
        export_files(spark, data_dir),
        out_dir or new_temp_path(spark, "export-trends"),
    )
    labelled = traffic.with_label(
        study.daily_means(), read_table(spark, data_dir, "language_labels")
    )
    return labelled.select("language", "ds", "label", "t", "n_pages", "mean_views")


def export_forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Call ``run_study`` on the export stored in the ``export_lines`` table."""
    return run_study(
        spark,
        export_files(spark, data_dir),
        out_dir or new_temp_path(spark, "export-study"),
    )


def summarise_export(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    site: str | None = None,
    languages: Sequence[str] = REPORTED_LANGUAGES,
    with_profile: bool = False,
) -> LanguageStudy:
    """Aggregate the CSV files into one mean series for each of the ``languages``, scanning the files once.

    Writes the ``series``, malformed lines with their file name and line number (``quarantine``), ``repeated_pages``,
    ``pages_per_language`` for all language codes, each language's ``top_pages`` and, optionally, the column ``profile``.
    """

    def parse(lines: DataFrame, header: str) -> DataFrame:
        typed = (
            profiling.with_field_types(lines, len(export.parse_header_columns(header)))
            if with_profile
            else lines
        )
        return export_parsing.parse_export(
            export.Export(typed, export.parse_header_dates(header))
        )

    header, numbered_lines, parsed = export.scan_export(spark, csv_dir, parse)
    pages = traffic.with_language(
        parsed.filter(F.isnull("reason")).select("page", "views"), site=site
    )
    wide = WideTable(
        pages.filter(F.col("language").isin(*languages)),
        export.parse_header_dates(header),
    )
    reports = publish_reports(
        out_dir,
        **(
            {
                "profile": _infer_column_types(
                    numbered_lines, export.parse_header_columns(header)
                )
            }
            if with_profile
            else {}
        ),
        series=traffic.mean_series(wide, "language"),
        top_pages=rankings.top_pages(wide.rows),
        pages_per_language=traffic.count_pages(pages),
        repeated_pages=export_parsing.find_duplicate_pages(parsed),
        quarantine=numbered_lines.filter("reason != 'empty_line'").select(
            "file_name", "line_no", "reason", "line_text"
        ),
    )
    return LanguageStudy(reports["series"], wide.days)


def _infer_column_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    return profiling.infer_types(
        profiling.explode_field_types(lines, len(names))
        .groupBy("position", "kind")
        .count(),
        names,
    )


def run_study(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    site: str | None = None,
    languages: Sequence[str] = STUDIED_LANGUAGES,
    holdout: int = HOLDOUT_DAYS,
    **options: int,
) -> DataFrame:
    """Run the full study and return the one-day-ahead forecast accuracy for each of the ``languages``.

    Writes the ``summarise_export`` reports (including the profile), the ``daily_means`` of all reported languages and
    the ``LanguageStudy.deliver`` reports. ``options`` sets the windows, lags and significance level of ``LanguageStudy``.
    """
    summary = summarise_export(
        spark,
        csv_dir,
        out_dir,
        site,
        [*REPORTED_LANGUAGES, *languages],
        with_profile=True,
    )
    study = LanguageStudy(
        summary.means.filter(F.col("language").isin(*languages)),
        summary.days,
        holdout=holdout,
        **options,
    )
    return study.deliver(out_dir, daily_means=summary.daily_means())

"""Run the full language study on the wide table with configurable sites, languages and holdout periods."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions.page_keys import STUDIED_LANGUAGES
from viewcast.operators import rankings, traffic
from viewcast.operators.series import HOLDOUT_DAYS
from viewcast.plans.languages.study import LanguageStudy
from viewcast.sources.tables import read_wide
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import run_concurrently, new_temp_path, save


class StudyConfig(NamedTuple):
    site: str
    languages: Sequence[str]
    holdout: int


STUDY_CONFIGS = (
    StudyConfig("pedia.example", ("de", "fr", "ja", "ru"), 60),
    StudyConfig("library.example", ("en", "ia"), 30),
    StudyConfig("software.example", ("ww",), 100),
)


def configured_studies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Sequence[StudyConfig] = STUDY_CONFIGS,
) -> DataFrame:
    """Run one study per configuration and return the forecast accuracy for each site and requested language.

    The reports for ``settings[n]`` are written to the directory ``study_<n>``.
    """
    wide, out_dir = read_wide(spark, data_dir), out_dir or new_temp_path(
        spark, "studies"
    )

    def run_config(
        index: int, site: str, languages: Sequence[str], holdout: int
    ) -> DataFrame:
        scores = run_study(wide, f"{out_dir}/study_{index}", site, languages, holdout)
        return scores.withColumns({"site": F.lit(site), "holdout": F.lit(holdout)})

    results = run_concurrently(
        spark,
        *(partial(run_config, index, *config) for index, config in enumerate(settings)),
    )
    columns = ("site", "language", "holdout", "status", "n_pages", "mape", "accuracy")
    return reduce(DataFrame.union, results).select(*columns)


def run_study(
    wide: WideTable,
    out_dir: str,
    site: str | None = None,
    languages: Sequence[str] = STUDIED_LANGUAGES,
    holdout: int = HOLDOUT_DAYS,
    **options: int,
) -> DataFrame:
    """Run a single study and return the forecast accuracy for each requested language.

    Writes ``series``, ``daily_means``, ``top_pages`` and the reports from ``LanguageStudy.deliver``.
    The status is ``no_pages`` for a language without pages and ``constant`` for one with a constant growth rate.
    ``options`` sets the window sizes, maximum lag and significance level of the ``LanguageStudy``.
    """
    pages = traffic.filter_languages(wide, languages, site)
    means = save(traffic.mean_series(pages, "language"), f"{out_dir}/series")
    study = LanguageStudy(
        means, wide.days, holdout=holdout, steady_growth="constant", **options
    )
    scores = study.deliver(
        out_dir,
        daily_means=study.daily_means(),
        top_pages=rankings.top_pages(pages.rows),
    )
    requested = means.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(sorted(set(languages)))).alias("language")
    )
    return requested.join(scores, "language", "left").fillna(
        {"status": "no_pages", "n_pages": 0, "n_scored": 0}
    )

"""Catalog of queries by name. A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewcast.plans.export import loading, study
from viewcast.plans.feed import reports as feed_reports
from viewcast.plans.languages import configured
from viewcast.plans.languages import reports as language_reports
from viewcast.plans.pages import backtests, diagnostics, forecasts, models
from viewcast.plans.revisions import refresh
from viewcast.plans.wide import audience, patterns, quality
from viewcast.streaming import backfill

MODULES = (
    loading,
    study,
    quality,
    audience,
    patterns,
    language_reports,
    configured,
    diagnostics,
    models,
    forecasts,
    backtests,
    feed_reports,
    refresh,
    backfill,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

"""Forecasts from the hourly feed, which is sparse per page and incomplete until late records arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import scores, vectors
from viewcast.operators import arima, feed, series
from viewcast.operators.grouping import aggregate_by, repartition_by_keys
from viewcast.sources.workspace import materialize

LAST_HOUR = 23


def backtest_as_of_report_hour(
    log: DataFrame,
    languages: Sequence[str],
    first_day: date,
    report_dates: Sequence[date],
    report_hour: int = 6,
) -> DataFrame:
    """Backtest each language's forecast for each report date ``ds``, refitting on point-in-time and final history.

    ``basis`` is ``known`` (records received before ``report_hour`` on that date) or ``final`` (all records).
    The feed is pre-aggregated by view date and the first report date on which a record was available, so downstream
    data size is bounded by the date range. Records with negative views are ignored.
    """
    first_report, last_report = (
        f"DATE '{bound(report_dates, default=first_day)}'" for bound in (min, max)
    )
    records = feed.clean_records(
        log.filter("views >= 0"), "language", "ds", "views", "received_at"
    )
    indexed = (
        records.filter(F.col("language").isin(*languages))
        .filter(f"ds BETWEEN '{first_day}' AND {last_report}")
        .selectExpr(
            "language",
            f"datediff(ds, '{first_day}') AS t",
            f"least(greatest(date(received_at - INTERVAL {report_hour} HOURS) + 1, {first_report}), {last_report} + 1) AS known_on",
            "views",
        )
    )
    partial_sums = aggregate_by(
        indexed, ["language", "t", "known_on"], "sum(views) AS views"
    )
    daily_arrivals = aggregate_by(
        partial_sums, ["language", "t"], "collect_list((known_on, views)) AS parts"
    )
    arrivals = aggregate_by(
        daily_arrivals,
        ["language"],
        "map_from_entries(collect_list((t, parts))) AS by_day",
    )
    requested_languages = log.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(languages))).alias("language")
    )
    cases = (
        requested_languages.join(arrivals, "language", "left")
        .selectExpr(
            "language",
            f"transform(sequence(0, datediff({last_report}, '{first_day}')), t -> by_day[t]) AS days",
        )
        .selectExpr("*", f"explode({vectors.date_array(report_dates)}) AS ds")
        .selectExpr(
            "*",
            f"datediff(ds, '{first_day}') AS n_days",
            "explode(array('known', 'final')) AS basis",
        )
    )

    def sum_views_where(day_expr: str, condition: str) -> str:
        return f"zeroifnull(aggregate({day_expr}, 0L, (sum, part) -> sum + IF({condition}, part.views, 0)))"

    available_views = sum_views_where("day", "basis = 'final' OR part.known_on <= ds")
    keys = ("language", "ds", "basis")
    history_expr = f"transform(slice(days, 1, n_days), day -> {available_views}) AS y"
    actual_expr = sum_views_where("days[n_days]", "true")
    histories = repartition_by_keys(
        cases.selectExpr(*keys, history_expr, f"{actual_expr} AS actual"), *keys
    )
    return arima.fit(
        series.validate_series(histories, allow_zero=True, steady_growth="constant")
    ).selectExpr(
        *keys,
        "aggregate(y, 0L, (sum, views) -> sum + views) AS history_views",
        "actual",
        *arima.TERMS,
        f"{scores.from_log1p(arima.expected_log(1))} AS forecast",
        f"{scores.percentage_error('forecast')} AS ape",
    )


def nowcast(
    log: DataFrame, days: Sequence[date], window_days: int = series.MEAN_WINDOW
) -> DataFrame:
    """Estimate each language's total views for each of ``days``, as of the start of each ``hour`` from 1 to 23.

    ``nowcast`` scales ``seen_views``, the day's views received so far, by a ratio over the previous ``window_days``
    days: their views received by now divided by those received by the same hour of their own day. It is null if the
    denominator is not positive. ``ape`` is its absolute percentage error against ``final_views``; only these two
    columns depend on later records.

    The feed is pre-aggregated by day and arrival delay, in whole hours from the start of that day, so downstream
    data size is bounded by the date range.
    """
    delay_hours = "24 * datediff(date(received_at), ds) + hour(received_at)"
    records = feed.clean_records(log, "language", "ds", "views", "received_at")
    with_delay = records.selectExpr(
        "*",
        f"least(greatest({delay_hours}, 0), {24 * window_days + LAST_HOUR}) AS delay",
    )
    arrivals = materialize(
        aggregate_by(with_delay, ["language", "ds", "delay"], "sum(views) AS views"),
        "arrivals",
    )
    window_arrivals = arrivals.selectExpr(
        "*", f"explode(sequence(0, {window_days})) AS age"
    ).selectExpr(
        "language",
        "ds + age AS ds",
        "age > 0 AS is_past",
        f"least(delay, {LAST_HOUR}) AS own_hour",
        f"least(greatest(delay - 24 * age, 0), {LAST_HOUR}) AS known_hour",
        "views",
    )
    partial_sums = aggregate_by(
        window_arrivals, window_arrivals.columns[:-1], "sum(views) AS views"
    )
    daily_arrivals = aggregate_by(
        partial_sums,
        ["language", "ds"],
        "collect_list((is_past, own_hour, known_hour, views)) AS parts",
    )
    date_spine = (
        arrivals.select("language")
        .distinct()
        .selectExpr("*", f"explode({vectors.date_array(days)}) AS ds")
    )
    date_spine = repartition_by_keys(date_spine, "language", "ds")

    def sum_views_where(condition: str) -> str:
        return f"zeroifnull(aggregate(parts, 0L, (sum, part) -> sum + IF({condition}, part.views, 0)))"

    hourly = date_spine.join(daily_arrivals, ["language", "ds"], "left").selectExpr(
        "*", f"explode(sequence(1, {LAST_HOUR})) hour"
    )
    return hourly.selectExpr(
        *("language", "ds", "hour"),
        f"{sum_views_where('NOT part.is_past AND part.known_hour < hour')} AS seen_views",
        f"{sum_views_where('NOT part.is_past')} AS final_views",
        f"{sum_views_where('part.is_past AND part.own_hour < hour')} AS early",
        f"IF(early > 0, double(seen_views) * {sum_views_where('part.is_past AND part.known_hour < hour')} / early, NULL) nowcast",
        "IF(final_views > 0, 100 * abs(nowcast - final_views) / final_views, NULL) AS ape",
    ).drop("early")


def forecast_intermittent(
    pages: DataFrame, smoothing: float = 0.1, holdout: int = series.HOLDOUT_DAYS
) -> DataFrame:
    """Forecast each page with the Teunter-Syntetos-Babai (TSB, 2011) method in a single pass over its ``views`` array.

    The probability that a day has views (``chance``) and the views on such a day (``size``) are exponentially
    smoothed, starting at the first day with views. Their product is the next day's ``forecast``, and ``rmse`` is
    the one-step-ahead error over the last ``holdout`` days.
    """
    squared_error = f"IF(s.t >= size(views) - {holdout}, pow(greatest(y, 0) - s.chance * nvl(s.size, 0), 2), 0)"
    state_expr = f"""aggregate(
        views,
        (0 AS t, 0 AS n_active, 0D AS chance, double(NULL) AS size, 0D AS squares),
        (s, y) -> (
            s.t + 1 AS t,
            s.n_active + IF(y > 0, 1, 0) AS n_active,
            s.chance + IF(y > 0, nvl2(s.size, {smoothing}D * (1 - s.chance), 1), -{smoothing}D * s.chance) AS chance,
            IF(y > 0, nvl(s.size + {smoothing}D * (y - s.size), y), s.size) AS size,
            s.squares + {squared_error} AS squares
        )
    )"""
    return pages.selectExpr("page", f"inline(array({state_expr}))").selectExpr(
        "page",
        "n_active",
        "chance",
        "size",
        "chance * nvl(size, 0) AS forecast",
        f"sqrt(try_divide(squares, least(t, {holdout}))) AS rmse",
    )

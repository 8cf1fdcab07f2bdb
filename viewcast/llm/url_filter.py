"""URL block and allow rules, with blocks propagated through redirects and canonical links. Uses no Python UDFs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm.components import connected_components, with_component
from viewcast.llm.expressions import ascii_lower, let
from viewcast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query string.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)="
COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Match each ``url`` against the rules and add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``, and can be any size. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest match wins, and allow rules
    win ties.

    ``links`` holds pairs of URLs for the same page, such as crawler redirects or the output of
    :func:`extract_declared_aliases`. Links are undirected and transitive, including through URLs not in ``pages``.
    URLs that differ only in scheme, default port, fragment or tracking parameters are aliases even without a link. A
    URL with no matching rule is blocked if a rule blocks any of its aliases, and allowed otherwise. ``blocked_alias``
    is the first such alias in sort order. An allow rule overrides inherited blocks but does not propagate, so a page
    cannot bypass a block by declaring an allowed page as its canonical URL.

    A URL that is null or lacks ``://`` has an empty host and path and no alias, and is allowed. Rules and links that
    contain a null are ignored. Duplicate rows are preserved, existing columns with the five output names are replaced,
    and empty input gives an empty result.
    """
    absolute_links = links.toDF("url", "target").filter(
        "contains(url, '://') AND contains(target, '://')"
    )
    links = materialize(absolute_links, "url-links")
    urls = (
        pages.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .filter("contains(url, '://')")
    )
    rule_matches = _with_matching_rule(urls.distinct(), rules).withColumn(
        "address", normalize_url(F.col("url"))
    )
    aliases = connected_components(
        links.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    )
    rule_matches = materialize(
        with_component(rule_matches, aliases, "address").drop("address"), "url-rulings"
    )
    blocked = (
        rule_matches.filter(F.col("ruling") == BLOCK)
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )
    url_verdicts = rule_matches.join(
        materialize(blocked, "url-blocked"), "component", "left"
    )

    rows = pages.drop("host", "path", "rule", "verdict", "blocked_alias").select(
        "url", F.struct("*").alias("row")
    )
    inherited_verdict = F.when(F.col("blocked_alias").isNotNull(), BLOCK).otherwise(
        ALLOW
    )
    return rows.join(url_verdicts, "url", "left").select(
        "row.*",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("ruling", inherited_verdict).alias("verdict"),
        F.when(F.col("ruling").isNull(), F.col("blocked_alias")).alias("blocked_alias"),
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh redirect in ``html``.

    The whole page is searched regardless of length, excluding comments and scripts. Each link produces one row, and a
    null or empty ``html`` or link produces none. Rows are not deduplicated, other columns are ignored, and empty input
    gives an empty result.
    """
    markup = F.regexp_replace("html", COMMENT_OR_SCRIPT_PATTERN, "")
    tags = pages.filter(F.col("html").rlike("(?i)canonical|refresh")).select(
        "url",
        F.explode(
            F.regexp_extract_all(markup, F.lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), 0)
        ).alias("tag"),
    )
    tag = F.col("tag")
    is_canonical = tag.ilike("<link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("<meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_url = F.regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)\burl\s*=\s*['"]?([^'"]*)""", 1
    )
    raw_url = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_url
    )
    links = tags.select(
        "url", F.replace(F.trim(raw_url), F.lit("&amp;"), F.lit("&")).alias("href")
    ).filter("href != ''")
    return links.select(
        "url", _resolve_url(F.col("url"), F.col("href")).alias("target")
    )


def extract_host(url: Column) -> Column:
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the URL parts that do not identify a page: scheme, default port, fragment and tracking parameters."""
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return F.concat(
        F.regexp_replace(extract_host(url), ":(80|443)$", ""),
        path,
        F.lit("?"),
        F.array_join(query_params, "&"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group), F.lit(""))


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best matching ``rule`` and its ``ruling`` for each distinct URL, using an equi-join on host suffixes."""
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        ascii_lower(F.col("host")), "path", "verdict"
    )
    rules = rules.toDF("suffix", "prefix", "ruling").dropna()
    max_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    parsed = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    candidates = parsed.select("url", "path", F.explode(suffixes).alias("domain"))
    matches = candidates.join(
        rules, F.expr("domain = suffix AND startswith(path, prefix)"), "left"
    )
    rule = F.concat("suffix", "prefix")
    priority = F.struct(
        F.length(rule), F.col("ruling") == ALLOW, rule.alias("rule"), "ruling"
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.ruling")
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def _resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL (RFC 3986, section 5)."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, f"^{pattern}", 0)

    origin = extract_base_prefix("[^/]*//[^/?#]*")
    base_dir = F.concat(
        origin, F.regexp_replace(extract_path(base), "/[^/]*+$", ""), F.lit("/")
    )
    prefix = (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(href.startswith("//"), extract_base_prefix("[^/]*"))
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), extract_base_prefix("[^?#]*"))
        .when(href.startswith("#"), extract_base_prefix("[^#]*"))
        .otherwise(base_dir)
    )
    return let(F.concat(prefix, href), _remove_dot_segments)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.left(path, F.length(path) - F.instr(F.reverse(path), "/"))
        return (
            F.when(segment == ".", path)
            .when(segment == "..", parent)
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    origin, path, tail = (
        F.regexp_extract(url, "(?s)^([^/]*//[^/?#]*)/([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    segments = F.split(F.regexp_replace(path, r"(^|/)\.\.?$", "$0/"), "/")
    has_dots = path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(
        has_dots,
        F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), tail),
    ).otherwise(url)

"""Match malformed page keys from the feed to catalog pages."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.operators.grouping import aggregate_by
from viewcast.sources.workspace import materialize

MATCH_RULES = ("same", "wrapped", "cut")
FRAGMENT_JOIN_KEYS = ["rule", "text"]


def match_keys(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the first matching ``rule``, ``n_candidates`` and the matched ``page``, if unique, to each distinct ``raw_page``.

    Keys are trimmed, NFC-normalised and lowercased before comparison. A key may equal a page (``same``), end with a
    slash and the page (``wrapped``) or be a prefix of the page (``cut``); otherwise its rule is ``none``. All three
    rules use one equi-join between key suffixes and page prefixes. Prefixes are counted first with map-side
    aggregation, so a prefix shared by most pages produces only one row per task.
    """
    feed_keys = materialize(
        unmatched.withColumn("key", _normalise_key("raw_page")), "unlisted-keys"
    )
    catalog_keys = materialize(
        catalog.select("page", _normalise_key("page").alias("key")), "listed-keys"
    )
    max_length = catalog_keys.agg(F.max(F.length("key"))).first()[0] or 0
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest catalog key.
    key_lengths = [
        n
        for (n,) in feed_keys.selectExpr("length(key) n")
        .filter(f"n BETWEEN 1 AND {max_length}")
        .distinct()
        .collect()
    ]

    segments = f"split(right(key, {max_length + 1}), '/')"
    suffixes = f"transform(slice({segments}, 2, {max_length + 1}), (part, i) -> substring_index(key, '/', -1 - i))"
    prefixes = f"transform(filter(from_json('{key_lengths}', 'array<int>'), n -> n < length(key)), n -> left(key, n))"
    feed_fragments = _explode_fragments(
        feed_keys, "raw_page", "array(key)", suffixes, "array(key)"
    )
    catalog_fragments = _explode_fragments(
        catalog_keys, "page", "array(key)", "array(key)", prefixes
    )
    fragment_counts = aggregate_by(
        catalog_fragments, FRAGMENT_JOIN_KEYS, "count(*) AS n", "min(page) AS page"
    )
    candidates = materialize(
        fragment_counts.join(
            feed_fragments.select(FRAGMENT_JOIN_KEYS).distinct(), FRAGMENT_JOIN_KEYS
        ),
        "wanted-fragments",
    )
    matches = aggregate_by(
        feed_fragments.join(candidates, FRAGMENT_JOIN_KEYS),
        ["raw_page", "rule"],
        "sum(n) AS n",
        "min(page) AS page",
    )
    return feed_keys.join(
        aggregate_by(matches, ["raw_page"], "min((rule, n, page)) AS best"),
        "raw_page",
        "left",
    ).selectExpr(
        "raw_page",
        f"nvl2(best, get(array{MATCH_RULES}, best.rule), 'none') AS rule",
        "zeroifnull(best.n) AS n_candidates",
        "IF(best.n = 1, best.page, NULL) AS page",
        *(name for name in unmatched.columns if name != "raw_page"),
    )


def _explode_fragments(df: DataFrame, id_col: str, *fragment_exprs: str) -> DataFrame:
    by_rule = df.selectExpr(
        id_col, f"posexplode(array({', '.join(fragment_exprs)})) AS (rule, texts)"
    )
    return by_rule.selectExpr(id_col, "rule", "explode(texts) AS text")


def _normalise_key(column: str) -> Column:
    """Trim, NFC-normalise and lowercase a key column.

    Spark has no built-in Unicode normalisation, so non-ASCII keys are handled by a Python UDF.
    """

    def normalise_keys(keys: pa.Array) -> pa.Array:
        normalised = [
            unicodedata.normalize("NFC", key).lower()
            for key in keys.drop_null().to_pylist()
        ]
        return pc.replace_with_mask(
            keys, keys.is_valid(), pa.array(normalised, keys.type)
        )

    key = F.trim(column)
    non_ascii_key = F.when(F.octet_length(key) > F.length(key), key)
    return F.coalesce(
        F.arrow_udf(normalise_keys, "string")(non_ascii_key), F.lower(key)
    )

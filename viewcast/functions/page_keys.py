"""Column expressions for parsing page keys of the form ``title_host_access_agent``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SITE = "pedia.example"
NO_LANGUAGE = "no_lang"
# The languages that reports cover, and the three whose mean traffic is modelled in depth.
REPORTED_LANGUAGES = ("en", "fr", "zh", "de", "es", "ja", "ru", NO_LANGUAGE)
STUDIED_LANGUAGES = ("en", "es", "zh")
# The known combinations of access method and agent.
CHANNELS = (
    "all-access_all-agents",
    "all-access_spider",
    "desktop_all-agents",
    "mobile-web_all-agents",
)


def extract_language(page: Column, site: str = DEFAULT_SITE) -> Column:
    """Extract the two lowercase letters before the first match of ``site``, defaulting to ``no_lang``.

    ``site`` is a regular expression and the match is not anchored, so ``simple.pedia.example`` gives ``le``.
    """
    language_code = F.regexp_extract(page, f"(?s)([a-z][a-z]).{site}", 1)
    return F.coalesce(F.nullif(language_code, F.lit("")), F.lit(NO_LANGUAGE))


def extract_channel(page: Column) -> Column:
    """Return the known channel that matches the key's suffix, defaulting to ``other``."""
    return F.coalesce(
        *(F.when(page.endswith(channel), channel) for channel in CHANNELS),
        F.lit("other"),
    )


def parse_page_key(page: Column) -> Column:
    """Parse a key into a struct of title, host, access and agent; null if it has fewer than three underscores."""
    parts = F.split(page, "_")
    title = F.substr(
        page, F.lit(1), F.length(page) - F.length(F.substring_index(page, "_", -3)) - 1
    )
    suffix_cols = (
        F.element_at(parts, idx).alias(name)
        for idx, name in ((-3, "host"), (-2, "access"), (-1, "agent"))
    )
    return F.when(F.size(parts) > 3, F.struct(title.alias("title"), *suffix_cols))

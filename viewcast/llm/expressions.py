"""Small native expressions that the corpus operators share."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SCAN_BLOCK_SIZE = 256


def word_count(text: Column) -> Column:
    """The number of runs of characters between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even where the body uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The n + 1 running results over an array of n integers, starting from 0.

    Appending to an array copies it, so a plain fold would be quadratic. This one folds blocks, then within blocks.
    """

    def scan(items: Column, first: Column) -> Column:
        return F.aggregate(
            items,
            F.array(first),
            lambda done, item: F.array_append(
                done, combine(F.element_at(done, -1), item)
            ),
        )

    def cut(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(SCAN_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        firsts = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                firsts,
                lambda block, first: F.slice(scan(block, first), 1, SCAN_BLOCK_SIZE),
            )
        )

    return let(let(numbers, cut), scan_blocks)

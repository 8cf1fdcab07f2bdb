"""PII detection and redaction: regexes find candidate spans, validators check them and context words adjust scores.

All logic uses row-level native Spark expressions, with no shuffle or Python UDFs. Quantifiers are possessive and
anchored at the start of a run, which keeps matching linear and avoids stack overflows on texts of any length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII.

    Leftmost non-overlapping matches of ``pattern`` that pass ``valid`` get the base ``score``. A nearby ``supporting``
    word raises it by 0.3 and an ``opposing`` word lowers it by the same amount; both fields are regex alternations.
    ``marks`` is a prefilter: only texts containing at least one of its characters are searched.
    """

    kind: str
    marks: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str


def passes_luhn(match: Column) -> Column:
    """Validate the Luhn checksum: double every second digit from the right and check that the digit sum is 0 mod 10."""
    digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = F.transform(digits, lambda digit, index: digit * (1 + index % 2))
    return (
        F.aggregate(
            terms,
            F.lit(0),
            lambda acc, term: (acc + term + (term > 9).cast("int")) % 10,
        )
        == 0
    )


def passes_mod_97(match: Column) -> Column:
    """Validate the ISO 13616 IBAN checksum: move the first four characters to the end, map A-Z to 10-35 and check that
    the resulting number is 1 mod 97."""
    rearranged = F.regexp_replace(match, "^(.{4})(.*)", "$2$1")
    characters = F.regexp_extract_all(rearranged, F.lit("[0-9A-Z]"), 0)
    remainder = F.aggregate(
        characters,
        F.lit(0),
        lambda acc, char: F.concat(acc, F.conv(char, 36, 10)).cast("int") % 97,
    )
    return remainder == 1


def _digit_count(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]+", ""))


DIGITS = "0123456789"
EMAIL = Recognizer(
    kind="email",
    marks="@",
    pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    valid=lambda match: F.lit(True),
    score=0.9,
    supporting="e-?mail|mailto|contact|write|courriel|correo|kontakt",
    opposing="ssh|scp|git|placeholder",
)
IP = Recognizer(
    kind="ip",
    marks=DIGITS,
    pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    valid=lambda match: F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
    ),
    score=0.8,
    supporting="ip|address|host|client|server|login",
    opposing="version|release|build|section|chapter",
)
CARD = Recognizer(
    kind="card",
    marks=DIGITS,
    pattern=r"[0-9](?:[\x20-]?[0-9])++",
    valid=lambda match: _digit_count(match).between(14, 19) & passes_luhn(match),
    score=0.85,
    supporting="card|credit|debit|visa|mastercard|cvv|expires|carte|tarjeta|kreditkarte",
    opposing="isbn|imei|tracking|serial|barcode",
)
PHONE = Recognizer(
    kind="phone",
    marks="+",
    pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
    valid=lambda match: _digit_count(match).between(10, 15),
    score=0.8,
    supporting="phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    opposing="total|sum|balance|latitude|longitude",
)
IBAN = Recognizer(
    kind="iban",
    marks=DIGITS,
    pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b",
    valid=passes_mod_97,
    score=0.85,
    supporting="iban|account|bank|transfer|konto|compte|cuenta",
    opposing="tracking|serial|voucher",
)
# The next three patterns are prone to false positives, so they need a supporting word to reach the default threshold.
LOCAL_PHONE = Recognizer(
    kind="local_phone",
    marks=DIGITS,
    pattern=r"(?=[(0-9])(?<![\w+(])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
    valid=lambda match: ~match.rlike(r"^\(?1"),
    score=0.35,
    supporting=PHONE.supporting,
    opposing="order|invoice|part|serial",
)
SSN = Recognizer(
    kind="ssn",
    marks=DIGITS,
    pattern=r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    valid=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    score=0.35,
    supporting="ssn|social security|taxpayer",
    opposing="order|invoice|part|serial",
)
CREDENTIAL = Recognizer(
    kind="credential",
    marks="=:",
    pattern=r"""(?<=[=:]\x20?["']?)[\w+/!#$%^*-]{8,}+(?![@.]\w)""",
    valid=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    score=0.35,
    supporting="password|passwd|pwd|passwort|contraseña|secret|token|api.?key",
    opposing="checksum|commit|placeholder",
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, LOCAL_PHONE, SSN, CREDENTIAL)


def with_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans``, an array with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap. They are sorted by start
    offset, then by the order of ``recognizers``. At the default ``threshold``, an opposing word cannot suppress a valid
    email address, IP address, card number, international phone number or IBAN; above 0.6 it can suppress any of them.

    Null or empty texts have no spans. Texts are not truncated, and rows are searched independently, including
    duplicates. An existing ``spans`` column is overwritten, and empty input gives empty output.
    """
    return docs.withColumn(
        "spans", _detect_spans(F.col("text"), recognizers, threshold)
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each span that :func:`with_spans` detects in ``text`` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Texts with no spans (including nulls) and all
    other columns are unchanged. Texts are not truncated, duplicate rows are each redacted, and empty input gives empty
    output.
    """
    text = F.col("text")
    return docs.withColumn(
        "text",
        let(
            _detect_spans(text, recognizers, threshold),
            lambda spans: _redact_spans(text, spans),
        ),
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    """Return the sorted spans that meet ``threshold``. Recognizers with the same ``marks`` share one prefilter."""
    span_arrays = []
    for marks in dict.fromkeys(recognizer.marks for recognizer in recognizers):
        scored_matches = [
            _score_matches(text, rule, rank)
            for rank, rule in enumerate(recognizers)
            if rule.marks == marks
        ]
        passes_prefilter = (
            text.contains(marks) if len(marks) == 1 else text.rlike(rf"[\Q{marks}\E]")
        )
        span_arrays.append(
            F.when(passes_prefilter, F.concat(*scored_matches)).otherwise(F.array())
        )
    accepted_spans = F.sort_array(
        F.filter(F.concat(*span_arrays), lambda span: span["score"] >= threshold)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def _score_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return every match with its offsets and score, which is null for invalid matches.

    Spark does not expose the offsets of all matches, so they are computed as a running sum of the lengths of the
    matches and the gaps between them. The gaps also provide the context for scoring.
    """

    def score_match(match: Column, before: Column, after: Column) -> Column:
        def adjust_for_context(context: Column) -> Column:
            has_supporting, has_opposing = (
                context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")
                for words in (recognizer.supporting, recognizer.opposing)
            )
            return F.round(
                F.least(
                    recognizer.score + CONTEXT_WEIGHT * (has_supporting - has_opposing),
                    F.lit(1.0),
                ),
                2,
            )

        context_text = F.concat_ws(
            " ",
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )
        return F.when(recognizer.valid(match), let(context_text, adjust_for_context))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                score_match(matches[index], gaps[index], gaps[index + 1]).alias(
                    "score"
                ),
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(
            F.slice(prefix_scan(offset_deltas, operator.add), 2, F.size(matches)),
            build_span,
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    ``substring`` scans from the start of the string, so the text between spans is extracted from fixed-size chunks.
    """

    def build_redacted_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = (start / CHUNK_CHARS).cast("int") + 1
            n_chunks = ((end - start) / CHUNK_CHARS).cast("int") + 2
            return F.substring(
                F.array_join(F.slice(chunks, first_chunk, n_chunks), ""),
                start % CHUNK_CHARS + 1,
                end - start,
            )

        def redact_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[index], span["start"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )
            return F.when(span["start"] >= max_ends[index], segment)

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), tail)

    chunks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)
    max_ends_expr = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        chunks_expr,
        lambda chunks: let(
            max_ends_expr, lambda max_ends: build_redacted_text(chunks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)

"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from viewcast.llm import pii, queries

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(match):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mod_97(match):
    iban = match.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


REFERENCE_VALIDATORS = {
    kind: is_valid for kind, (_, is_valid) in REFERENCE_RULES.items()
} | {
    "iban": mod_97,
    "local_phone": lambda match: extract_digits(match)[0] != 1,
    "ssn": lambda match: all(map(int, match.split("-")))
    and match[:3] != "666"
    and match[0] != "9",
    "credential": lambda match: bool(extract_digits(match))
    and any(map(str.isalpha, match)),
}


def reference_scored_spans(text):
    """Return spans of all PII kinds, scored on words within 40 characters, up to the pattern's adjacent matches."""
    spans = []
    for recognizer in pii.RECOGNIZERS:
        gaps = regex.split(recognizer.pattern, text, flags=regex.ASCII)
        for match, before, after in zip(
            regex.finditer(recognizer.pattern, text, regex.ASCII), gaps, gaps[1:]
        ):
            context_words = regex.findall(
                r"\p{L}+", f"{before[-40:]} {after[:40]}".lower()
            )
            has_supporting, has_opposing = (
                any(word in keywords.split("|") for word in context_words)
                for keywords in (recognizer.supporting, recognizer.opposing)
            )
            score = round(
                min(recognizer.score + 0.3 * (has_supporting - has_opposing), 1), 2
            )
            if REFERENCE_VALIDATORS[recognizer.kind](match[0]) and score >= 0.5:
                spans.append((recognizer.kind, *match.span(), score))
    return sorted(spans, key=lambda span: span[1])


def redact_texts(spark, texts, **options):
    docs = create_dataframe(spark, list(enumerate(texts))).repartition(2)
    return [row.text for row in sorted(pii.redact(docs, **options).collect())]


def test_scored_spans_match_reference_for_all_pii_kinds(spark):
    rng = random.Random(1)
    fragments = [
        CARD_NUMBER,
        "a@b.example",
        "10.0.0.1",
        "+49 30 1234567",
        "(212) 555-0100",
        "112-555-0100",
        "212.555.0100",
    ]
    fragments += [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "DE89370400440532013001",
        "= abc123def456",
    ]
    fragments += [
        "123-45-6789",
        "666-45-6789",
        "123-00-6789",
        ": onlyletters",
        "😀 filler words",
        "x" * 30,
    ]
    fragments += (
        "Phone SSN password account serial order version commit git telephones".split()
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    result = sorted(
        pii.with_spans(create_dataframe(spark, list(enumerate(texts)))).collect()
    )
    assert [row.spans for row in result] == [
        reference_scored_spans(text) for text in texts
    ]
    assert {span.kind for row in result for span in row.spans} == set(
        REFERENCE_VALIDATORS
    )


def test_spans_match_reference_regexes_on_sample_and_random_texts(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    fragments = [
        *"0123456789..  -+@_()a😀é\n",
        "255.",
        "256",
        "000",
        "1.2.3",
        "+49 30",
        "a@b.c",
        CARD_NUMBER,
    ]
    fragments += [" version ", " isbn "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        text for _, text, *_ in read_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f",
        "0000000000000000255.1.1.1",
        "99999999999999999999.1.1.1.1",
        f"7 {CARD_NUMBER}",
    ]
    data_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    result = sorted(queries.personal_data_spans(spark, data_dir).collect())
    for row, text in zip(result, texts, strict=True):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ], text
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        ), text
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_RULES))
        ] == serialized_spans
    assert all(sum(row[column] for row in result) > 20 for column in range(1, 5))


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        f"pay {CARD_NUMBER}.": "pay <CARD>.",
        "pay 4111 1111 1111 1112.": None,
        "to GB82 WEST 1234 5698 7654 32, or DE89370400440532013000": "to <IBAN>, or <IBAN>",
        "to GB83 WEST 1234 5698 7654 32": None,
        "SSN 123-45-6789": "SSN <SSN>",
        "SSN 666-45-6789": None,
        "row 123-45-6789": None,
        "(202) 555-0143 is my Phone": "<LOCAL_PHONE> is my Phone",
        "call about order 202-555-0143": None,
        "phone" + " far" * 20 + " 202-555-0143": None,
        "call +1 (202) 555-0143": "call <PHONE>",
        'password = "madeup1234"': 'password = "<CREDENTIAL>"',
        "colour=ff00aa11": None,
        "😀 10.0.0.1@mail.example, 10.0.0.2": "😀 <EMAIL>, <IP>",
    }
    assert redact_texts(spark, cases) == [
        expected or text for text, expected in cases.items()
    ]
    assert redact_texts(spark, ["version 1.2.3.4", "at 1.2.3.4"], threshold=0.7) == [
        "version 1.2.3.4",
        "at <IP>",
    ]


def test_context_words_adjust_score(spark):
    docs = create_dataframe(
        spark, [(None, f"{word} 1.2.3.4") for word in ("server", "at", "at", "version")]
    )
    result = pii.with_spans(
        with_conflicting_columns(docs, "spans", "kind", "span")
    ).collect()
    assert [row.spans[0].score for row in result] == [1.0, 0.8, 0.8, 0.5]


def test_handles_edge_case_and_very_long_texts(spark):
    texts_without_pii = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "+1" + "(" * 200_000,
        "=" + "a" * 200_000,
    ]
    texts_without_pii += EDGE_CASE_TEXTS
    texts_with_pii = ["é a@b.example " * 30_000, "x@" + "a." * 100_000 + "b"]
    assert redact_texts(spark, texts_without_pii + texts_with_pii) == [
        *texts_without_pii,
        "é <EMAIL> " * 30_000,
        "<EMAIL>",
    ]

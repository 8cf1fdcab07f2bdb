"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, LONG = pa.string(), pa.int64()
COLUMNS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": pa.int32()},
    "embeddings": {
        "vec_id": LONG,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
}
SYLLABLES = {
    "aa": "ka lo mi tu ne ra so vi".split(),
    "bb": "ak ol im ut en ar os iv".split(),
    "cc": "ша ло ми ту не ра со ви".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "12 34 !?",
    "no\u00a0break\u2003space \x00 \x1c \u0085 É é",
    "😀 emoji 😀 and 漢字 漢字",
    "same line\nsame line\n\n\nsame line\r\n same line\nsame line",
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted trailing columns are filled with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
    )


def create_dataframe(spark, rows: list[tuple], name: str = "documents"):
    return spark.createDataFrame(table(name, rows))


def with_conflicting_columns(df, *names: str):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    for name in COLUMNS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(COLUMNS[name])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids

"""A small edge-case dataset. All page keys, counts and malformed lines are synthetic test data."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DAYS = [date(2016, 6, 1) + timedelta(days=t) for t in range(150)]
N = len(DAYS)
HEADER = ",".join(["Page", *map(str, DAYS)])
TEXT = pa.string()
LONG = pa.int64()
DAY = pa.date32()
TIME = pa.timestamp("us")
COLUMNS = {
    "traffic_wide": {"page": TEXT} | {f"d{day:%Y_%m_%d}": pa.float64() for day in DAYS},
    "export_lines": {"file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "page_daily": {"page": TEXT, "ds": DAY, "views": LONG},
    "view_revisions": {
        "revision_id": LONG,
        "page": TEXT,
        "ds": DAY,
        "views": LONG,
        "revised_at": TIME,
    },
    "view_log": {
        "log_id": LONG,
        "page": TEXT,
        "viewed_at": TIME,
        "views": LONG,
        "received_at": TIME,
    },
    "page_catalog": {"page": TEXT, "created_on": DAY},
    "calendar_days": {"ds": DAY},
    "language_labels": {"lang_code": TEXT, "lang_name": TEXT},
}


def key(title: str, language: str = "en", channel: str = "desktop_all-agents") -> str:
    return f"{title}_{language}.pedia.example_{channel}"


EDGE_CASE_KEYS = [
    key('Comma,_"quote"_back\\slash\\'),
    key("Café", "es"),
    key("Café", "es"),
    key("café", "es"),
    key("\U0001f600", "zh", "all-access_spider"),
    key("（山）", "zh", "all-access_spider"),
    key("About_(fr.pedia.example)", "es"),
    key("Easy", "simple"),
    key("Loud", "EN"),
    key(" padded ", "de") + " ",
    key("Long" * 700, "de", "mobile-web_all-agents"),
    "File:no_lang.png_media.library.example_all-access_all-agents",
    "two_under_scores",
    "___",
]


def generate_traffic(
    rng: np.random.Generator, level: float, n_days: int = N
) -> list[int]:
    """Generate positive daily view counts with random-walk drift and weekly seasonality."""
    weekly = rng.uniform(-0.3, 0.3) * (np.arange(n_days) % 7 > 4)
    return (
        1
        + rng.poisson(
            level
            * np.exp(
                rng.normal(0, 0.04, n_days).cumsum()
                + weekly
                + rng.normal(0, 0.1, n_days)
            )
        )
    ).tolist()


def generate_wide_rows(rng: np.random.Generator) -> list[tuple]:
    channels = ("desktop_all-agents", "mobile-web_all-agents", "all-access_spider")
    regular_keys = [
        key(f"Topic_{i}", code, channel)
        for i in range(3)
        for code in ("en", "es", "de")
        for channel in channels
    ]
    rows = []
    for page in regular_keys + EDGE_CASE_KEYS + regular_keys[:3] + [None, None, ""]:
        cells = generate_traffic(rng, rng.choice([3, 40, 900]))
        for t in rng.integers(N, size=6):
            cells[t : t + 3] = [
                rng.choice([None, float("nan"), 0]) for _ in cells[t : t + 3]
            ]
        rows.append((page, *cells))
    tied_views = generate_traffic(rng, 3e9)
    return rows + [
        rows[4],
        (key("Never"), *[None] * N),
        (key("Never"), *[float("nan")] * N),
        (key("Halves"), *[None] * 70, *generate_traffic(rng, 20, N - 70)),
        (key("Halves"), *generate_traffic(rng, 20, 60), *[None] * (N - 60)),
        (key("Middle"), *[None] * 9, *generate_traffic(rng, 20, N - 20), *[None] * 11),
        (key("Twin", "fr"), *tied_views),
        (key("Twin", "fr"), *tied_views[::-1]),
        (key("Twin_b", "fr"), *tied_views),
        (key("Flat", "ja"), *[7] * N),
        (key("Zeros", "ru"), *[0] * N),
        (key("Refund", "it"), *[-5] * 30, *generate_traffic(rng, 4, N - 30)),
        (key("Refund", "zh"), *[1] * 40, -(10**6), *[1] * (N - 41)),
    ]


def export_lines(wide_rows: list[tuple]) -> list[tuple]:
    def format_csv_line(page, *cells):
        fields = [
            "" if c is None or c != c else f"{c}.0" if t % 9 == 1 else str(c)
            for t, c in enumerate(cells)
        ]
        return ",".join(
            [
                "" if page is None else '"' + page.replace('"', '""') + '"',
                *fields[:-1],
                "",
            ]
        )

    valid = [format_csv_line(*row) for row in wide_rows if not (row[1] or 0) > 1e9]
    ones = ",1" * (N - 1) + ","
    malformed = [
        "",
        '"Cut, inside the key',
        '"Text"after' + ones,
        key("Short") + ",1,2",
        key("Surplus") + ones + ",3,4",
        key("Word") + ",1,2,n/a,12k" + ones[8:],
        key("Exponent") + ",1,1,1,1,1e3" + ones[10:],
        key("Dot") + ",1,1,1,1,1,5." + ones[12:],
        key("Quoted_word") + ',1,1,"2,5"' + ones[6:],
        key("Open_cell") + ',1,1,"2' + ones[6:],
    ]
    edge_cases = [
        key('Inner"quote') + ones,
        key("Quoted_cells") + ',"12","",1,1,1,1,3000000000' + ones[14:],
        key("Short") + ones,
    ]
    files = {
        "a.csv": valid[:20] + malformed[:5],
        "b #1+%20-é.csv": malformed[5:] + valid[20:] + edge_cases,
        "blank.csv": [""],
        "bare.csv": [],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def generate_watched_pages(rng: np.random.Generator) -> list[tuple]:
    series = {
        page: generate_traffic(rng, rng.choice([5, 80, 5000]))
        for page in EDGE_CASE_KEYS[:9]
    }
    series |= {
        key(f"Days_{n}", "de"): generate_traffic(rng, 60, n)
        for n in (1, 13, 14, 29, 30, 61, 62, 129, 130)
    }
    series |= {
        key("Huge"): generate_traffic(rng, 4e9),
        key("Flat", "ja"): [9] * N,
        key("Flat_at_first"): [9] * 50 + generate_traffic(rng, 9, 100),
        key("Zeros", "ru"): [0] * N,
        key("Died"): generate_traffic(rng, 30, 45) + [0] * 105,
        key("Failed_count"): generate_traffic(rng, 30, 120)
        + [-1]
        + generate_traffic(rng, 30, 29),
        key("Nulls"): [None] * 3
        + generate_traffic(rng, 30, 60)
        + [None] * 5
        + generate_traffic(rng, 30, 80)
        + [None, -1],
        key("Unknown", "fr"): [None] * 40,
        key("Steps"): generate_traffic(rng, 20, 40)
        + generate_traffic(rng, 400, 50)
        + generate_traffic(rng, 4000, 60),
        key("Pulse"): [1] * 50 + [50] * 50 + [1] * 50,
        key("On_the_threshold"): [2] * 10 + [0, 4, 1, 3, 2, 2, 2, 2, 2, 2, 2, 2, 5],
        key("Twice"): generate_traffic(rng, 50),
    }
    rows = [
        (page, day, views)
        for page, counts in series.items()
        for day, views in zip(DAYS, counts)
    ]
    rows += [
        (key("Twice"), DAYS[t], views)
        for t, views in ((5, 1), (6, None), (125, 2), (130, 900), (130, 900))
    ]
    rows += [
        (key("Gaps"), day, views)
        for day, views in zip(
            DAYS[:40] + DAYS[45:105] + DAYS[120::2], generate_traffic(rng, 70)
        )
    ]
    rows += [
        (key("Newcomer"), day, views)
        for day, views in zip(DAYS[100:], generate_traffic(rng, 70))
    ]
    return rows


def generate_corrections(rng: np.random.Generator) -> list[tuple]:
    pages = [
        *EDGE_CASE_KEYS[:4],
        key("Gaps"),
        key("Days_29", "de"),
        key("Nulls"),
        key("Only_revised", "it"),
    ]
    rows = []
    for revision_id in range(160):
        day = DAYS[rng.choice([0, 1, 29, 30, 42, 110, 149])]
        revised_at = datetime(2016, 10, 30) + timedelta(days=int(rng.integers(2)))
        rows.append(
            (
                revision_id,
                rng.choice(pages),
                day,
                rng.choice([None, -1, 0, 17, 250]),
                revised_at,
            )
        )
    latest_revisions = [
        (200, EDGE_CASE_KEYS[0], DAYS[80], 99_999, datetime(2016, 11, 1)),
        (
            201,
            key("Flat", "ja"),
            DAYS[-1] + timedelta(days=70),
            None,
            datetime(2016, 11, 30, 23),
        ),
        (202, key("Brand_new"), DAYS[3], 5, datetime(2016, 11, 2)),
    ]
    return rows + latest_revisions + rows[::10]


def generate_feed(rng: np.random.Generator) -> list[tuple]:
    pages = [key("Hot")] * 8 + EDGE_CASE_KEYS + [key("Unlisted", "ja"), None]
    rows = []
    for log_id in range(3000):
        viewed_at = datetime(2016, 5, 29) + timedelta(hours=log_id * 5 // 4)
        views = rng.choice([None, 0, -2, 700, *range(1, 30)])
        delay = timedelta(
            hours=int(
                rng.choice([-2, 1, 1, 1, 30 - viewed_at.hour, 29 - viewed_at.hour, 700])
            )
        )
        rows.append(
            (
                log_id,
                rng.choice(pages),
                viewed_at if log_id % 97 else None,
                views,
                viewed_at + delay,
            )
        )
    rows.append(
        (5000, key("Unread", "ru"), datetime(2016, 7, 1), 0, datetime(2016, 7, 1, 1))
    )
    return sorted(rows, key=lambda row: row[4]) + rows[::25]


def tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    wide_rows = generate_wide_rows(rng)
    daily_rows = generate_watched_pages(rng)
    catalog_pages = [
        key("Hot"),
        key("Silent", "ru"),
        key("Line\nbreak", "it"),
        *EDGE_CASE_KEYS,
    ]
    return {
        "traffic_wide": wide_rows,
        "export_lines": export_lines(wide_rows)[::-1],
        "page_daily": [daily_rows[i] for i in rng.permutation(len(daily_rows))],
        "view_revisions": generate_corrections(rng),
        "view_log": generate_feed(rng),
        "page_catalog": [
            (page, (date(2016, 7, 15), None, date(2010, 1, 1))[i % 3])
            for i, page in enumerate(catalog_pages)
        ],
        "calendar_days": [(day,) for day in DAYS[::-1] if day != DAYS[50]],
        "language_labels": [
            ("en", "English"),
            ("es", "Spanish"),
            ("no_lang", "Unidentified"),
            ("xx", "Unused"),
        ],
    }


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, types in COLUMNS.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows_by_table.get(name, [])],
            pa.schema(types),
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)

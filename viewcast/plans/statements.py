"""Reference SQL for the queries, in DuckDB's dialect, used to validate results independently of Spark.

Each statement reads the input tables by name through the definitions in ``shared_definitions.sql``.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent.parent
SHARED_DEFINITIONS_PATH = Path(__file__).with_name("shared_definitions.sql")


def load_statements() -> dict[str, str]:
    """Load each ``<query>.sql`` file with the shared definitions prepended, keyed by query name."""
    definitions = SHARED_DEFINITIONS_PATH.read_text(encoding="utf-8")
    files = sorted(
        path for path in PACKAGE_DIR.rglob("*.sql") if path != SHARED_DEFINITIONS_PATH
    )
    return {
        path.stem: f"{definitions}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in files
    }

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx
from tests.comparison import select
from viewcast.plans.pages.inputs import MONITORING_START
from viewcast.sources import export
from viewcast.sources.tables import read_table
from viewcast.streaming.export_loader import ExportLoader, read_landing_stream


def setup_incremental_table(data_dir, table_name, target_dir, n_files):
    """Copy a data directory with most of one table in ``n_files`` files; return a callback that adds the rest as one file.

    Lines from the same export file stay together, and the model training period is included in the initial files.
    """
    shutil.copytree(
        data_dir,
        target_dir,
        ignore=shutil.ignore_patterns(f"{table_name}.*"),
        dirs_exist_ok=True,
    )
    target_dir.chmod(0o700)
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    table_dir = target_dir / f"{table_name}.parquet"
    split_keys = np.arange(len(table))
    if table_name == "export_lines":
        split_keys = np.unique(table["file_name"], return_inverse=True)[1]
    if table_name == "page_daily":
        split_keys *= table["ds"].to_numpy() >= MONITORING_START
    table_dir.mkdir()

    def write_part(part_index):
        pq.write_table(
            table.filter(split_keys % (n_files + 1) == part_index),
            table_dir / f"part {part_index}.parquet",
        )

    for part_index in range(n_files):
        write_part(part_index)
    return lambda: write_part(n_files)


def create_january_records(spark, n_pages):
    """Create one synthetic view log record per page and day for January 2016."""
    return spark.range(0, 31 * n_pages, 1, 2).selectExpr(
        "id AS log_id",
        f"sha2(string(id % {n_pages}), 256) AS page",
        f"make_timestamp_ntz(2016, 1, int(1 + id DIV {n_pages}), 5, 0, 0) AS viewed_at",
        "1L AS views",
        "viewed_at + INTERVAL 1 HOUR AS received_at",
    )


def test_landing_files_are_loaded_once_and_validated_against_header(spark, tmp_path):
    # All lines, including the corrupt ones, are synthetic.
    header = "Page,2016-01-01,2016-01-02"
    landing_dir = tmp_path / "landing"
    job = ExportLoader(spark, f"{tmp_path}/job", export.parse_header_dates(header))
    landing_dir.mkdir()
    (landing_dir / "first one.csv").write_text(f"{header}\nx,1,\n\n{header}\n")
    assert job.catch_up(read_landing_stream(spark, str(landing_dir), 5)).collect() == [
        ("first one.csv", 1, 1, 1, 1.0)
    ]
    (landing_dir / "shifted.csv").write_text("Page,2016-01-02,2016-01-03\ny,1,2\n")
    assert sorted(
        job.catch_up(read_landing_stream(spark, str(landing_dir), 5)).collect()
    )[1:] == [("shifted.csv", 0, 1, 0, 0.0)]
    assert job.pages.read().collect() == [("first one.csv", "x", [1.0, None])]
    assert sorted(job.quarantine.read().collect()) == [
        ("first one.csv", "not_a_number", header),
        ("shifted.csv", "wrong_header", "y,1,2"),
    ]

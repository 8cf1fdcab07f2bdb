import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import write_tables
from viewcast.llm import cli, queries


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert (
        "minhash_near_duplicates Groups of documents that are linked by sharing 85%"
        in help_text
    )
    assert "read_corpus_table" not in help_text


def test_job_writes_output_and_fails_if_it_exists(spark, tmp_path, capsys):
    # The email address is synthetic.
    io_dirs = [
        write_tables(tmp_path, documents=[(1, "ask someone@mail.example"), (2, None)]),
        str(tmp_path / "out"),
    ]
    cli.main(["personal_data_spans", *io_dirs])
    assert "2 rows" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="already exists"):
        cli.run_job(queries.personal_data_spans, io_dirs)
    assert pq.read_table(io_dirs[1]).sort_by("doc_id")["spans"].to_pylist() == [
        "email:4:24",
        "",
    ]

"""Tests for jobs against their reference SQL on edge-case rows, and for all jobs on empty tables."""

import duckdb
import pytest

import corpus_pipeline
from roadgauge.llm import jobs
from roadgauge.llm.__main__ import main
from roadgauge.sql import build_query
from tests.comparison import assert_same_rows
from tests.llm.corpus import SCHEMAS

SQL_BY_JOB = {
    jobs.boilerplate_removal: "texts_without_boilerplate",
    jobs.benchmark_overlap: "benchmark_hits",
    jobs.url_verdicts: "longest_url_rules",
    jobs.archived_pages: "archive_records",
}
OTHER_JOBS = [
    jobs.near_duplicate_groups,
    jobs.lattice_scores,
    jobs.pseudonymised_documents,
    jobs.packed_sequences,
    jobs.document_languages,
    jobs.host_quality_verdicts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            table = connection.read_parquet(f"{corpus_dir}/{name}.parquet")
            table.select(*schema.names).create_view(name)
        expected = connection.sql(build_query(SQL_BY_JOB[job])).to_arrow_table()
    assert_same_rows(job(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize("job", [*SQL_BY_JOB, *OTHER_JOBS])
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


def test_cli_writes_job_output(spark, samples, tmp_path):
    main(["url_verdicts", str(samples / "sf0.001"), str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == 50


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        jobs.resolve_tokenizer_path("some.json")

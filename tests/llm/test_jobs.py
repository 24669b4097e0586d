"""Test the corpus jobs for parity with their reference SQL, recovery from shuffle output loss and CLI execution."""

import duckdb
import pyarrow as pa
import pytest

from clicklens import cli
from clicklens.llm import jobs, jobs_sql
from tests.support import assert_same_rows
from tests.test_lost_work import losing_work

SQL_BY_JOB = {
    jobs.find_exact_copies: jobs_sql.EXACT_DUPLICATES_SQL,
    jobs.find_benchmark_passages: jobs_sql.BENCHMARK_PASSAGES_SQL,
    jobs.cut_repeated_passages: jobs_sql.REPEATED_PASSAGES_SQL,
}
SHUFFLING_JOBS = [
    jobs.find_exact_copies,
    jobs.find_near_copies,
    jobs.cut_repeated_passages,
    jobs.score_with_language_model,
    jobs.export_token_ids,
]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, typical_corpus, job):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{typical_corpus.folder}/{table}.parquet").create_view(
            table
        )
    assert_same_rows(
        job(spark, typical_corpus.folder), pa.table(connection.sql(SQL_BY_JOB[job]))
    )


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_shuffle_output_loss(spark, odd, job):
    expected = job(spark, odd.folder).toArrow()
    with losing_work(spark) as injected_faults:
        actual = job(spark, odd.folder).toArrow()
    assert injected_faults
    assert_same_rows(actual, expected)


def test_cli_prints_job_output(spark, odd, capsys):
    cli.main(["extract_articles", "--data-dir", odd.folder], spark, [jobs])
    assert "Fish & chips" in capsys.readouterr().out

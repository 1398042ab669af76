"""End-to-end pipeline tests and empty-input tests for every job. The secret token in the test data is fake."""

from functools import partial

import pytest

import corpus_pipeline
from tests.llm.support import documents, edited, edge_case_rows, generate_text
from tests.llm.test_bpe import load_reference_tokenizer
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import frame
from tillhouse.catalogue import get_package_jobs
from tillhouse.execution import run_concurrently
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.llm.corpus import read_corpus

ITEM = generate_text("item", 20)
JOBS = [*get_package_jobs("llm").values(), corpus_pipeline.run]


def write_corpus(spark, corpus_dir, rows, benchmark_rows):
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "'made up' AS source", "bigint(length(text)) AS n_chars"
        ),
        "benchmark": frame(spark, "item_id bigint, text string", benchmark_rows),
        "labels": frame(spark, "doc_id bigint, quality int, toxic int", []),
        "embeddings": spark.createDataFrame(
            [], "vec_id bigint, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["ka", "lu"] * 10)
    ]
    text_with_secret = (
        f"{generate_text('a', 100)} token = '{'0f' * 10}' {generate_text('b', 50)}"
    )
    dropped_rows = [
        (30, "ελληνικό κείμενο " * 20),
        (31, clean_rows[0][1]),
        (32, edited(clean_rows[1][1], {70})),
    ]
    dropped_rows += [(33, f"{generate_text('c', 50)} {ITEM}")]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *dropped_rows, (34, text_with_secret), *edge_case_rows()],
        [(1, ITEM)],
    )

    retained_rows = {
        row[:2] for row in clean_rows + edge_case_rows() if (row[1] or "").strip()
    }
    retained_rows.add((34, text_with_secret.replace("0f" * 10, "[SECRET]")))
    tokenizer = load_reference_tokenizer(queries.TOKENIZER)
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in retained_rows
    ]
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids"), expected
    )


def test_job_runs_from_command_line(spark, small_dir, tmp_path):
    main(["secret_scan", small_dir, str(tmp_path / "found")])
    assert (
        spark.read.parquet(str(tmp_path / "found")).count()
        == read_corpus(spark, small_dir).count()
    )


@pytest.fixture(scope="module")
def results_of_empty_tables(spark, tmp_path_factory):
    def run_job(job):
        return collect_rows(job(spark, corpus_dir))

    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("empty"), [], [])
    return dict(
        zip(JOBS, run_concurrently(spark, *(partial(run_job, job) for job in JOBS)))
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(results_of_empty_tables, job):
    assert results_of_empty_tables[job] == []


def test_jobs_handle_multi_megabyte_text(spark, tmp_path):
    long_text = generate_text("long", 450_000)
    num_docs = 12
    rows = [
        (0, long_text, "ka"),
        (1, f"{long_text} {ITEM}", "ka"),
        *((n, generate_text(n, 80), "ka") for n in range(2, num_docs)),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(1, ITEM)])
    jobs = {
        name: job
        for name, job in get_package_jobs("llm").items()
        if name not in ("nearest_vectors", "phrase_collocations")
    }
    actions = (
        lambda job=job: job(spark, corpus_dir).collect() for job in jobs.values()
    )
    results = dict(zip(jobs, run_concurrently(spark, *actions)))
    assert len(long_text) > 2**21 and {len(rows) for rows in results.values()} == {
        num_docs
    }
    duplicate_by_job = {
        name: next(row for row in rows if row.doc_id == 1)
        for name, rows in results.items()
    }
    assert (
        duplicate_by_job["near_duplicates"].class_id
        == duplicate_by_job["sketch_dedup"].component_id
        == 0
    )
    assert (
        duplicate_by_job["benchmark_contamination"].n_hit,
        duplicate_by_job["passage_dedup"].text,
    ) == (20, f" {ITEM}")

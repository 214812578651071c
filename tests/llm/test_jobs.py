"""End-to-end tests for the reports and the corpus pipeline."""

import duckdb
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from lightyard.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, perturb_text, generate_text
from tests.support import assert_rows, get_data_dir


def write_input_tables(spark, data_dir, rows, benchmark_items=()):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        list(enumerate(benchmark_items)), "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    pages.write.parquet(f"{data_dir}/pages.parquet")
    return docs


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(jobs.archived_pages, jobs.ARCHIVED_PAGES_SQL, id="pages"),
        pytest.param(jobs.repeated_passages, jobs.REPEATED_PASSAGES_SQL, id="passages"),
    ],
)
def test_report_matches_reference_sql(spark, report, statement):
    data_dir = get_data_dir("sf0.001")
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        assert_rows(report(spark, data_dir), conn.execute(statement).fetchall())


@pytest.mark.parametrize("job", [*jobs.REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, folder, job):
    write_input_tables(spark, folder, [])
    assert job(spark, folder).collect() == []


def test_language_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    held_out = (
        jobs.document_languages(spark, data_dir)
        .filter("held_out")
        .join(jobs.read(spark, data_dir), "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_pipeline_applies_every_stage(spark, folder):
    benchmark_item = generate_text("item", 30)
    clean_texts = [generate_text(i, 120, ["en", "de"][i % 2]) for i in range(40)]
    # The email address is synthetic.
    clean_texts[1] += " someone@example.com"
    rejected_texts = [
        *EDGE_CASE_TEXTS[:3],
        "1 2 3",
        clean_texts[0],
        perturb_text(clean_texts[2], 1, 0.01),
        f"{generate_text(-1, 50)} {benchmark_item}",
    ]
    rows = [
        (i, text, ["en", "de"][i % 2], "ab"[i < 10])
        for i, text in enumerate(clean_texts + rejected_texts)
    ]
    docs = write_input_tables(spark, folder, [*rows, rows[3]], [benchmark_item])

    mixed_df = corpus_pipeline.run(spark, folder)
    copies_by_id = dict(mixed_df.groupBy("doc_id").count().collect())
    assert mixed_df.dtypes == [*docs.dtypes, ("copy", "int")]
    assert max(copies_by_id) < 40 and {copies_by_id[i] for i in range(10)} == {2, 3}
    assert 11 <= sum(copies_by_id.get(i, 0) for i in range(10, 40)) <= 15
    assert mixed_df.filter("doc_id = 1").first().text.endswith(" [EMAIL]")
    assert mixed_df.filter("n_chars <> length(text)").isEmpty()

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ("score", "row", "kept", "n_removed_lines", "token_ids", "digest")
COOKIE_NOTICE = "We use cookies."
BENCHMARK_ITEM = generate_text(900, 30)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of regular documents 0-199 followed by edge cases; odd ids up to 199 contain the made-up insult "blorp"."""
    texts = [
        generate_text(doc_id, 40, 300) + " blorp" * (doc_id % 2) + f"\n{COOKIE_NOTICE}"
        for doc_id in range(200)
    ]
    original = generate_text(500, 400, 300)
    texts += [
        COOKIE_NOTICE,
        original,
        original,
        apply_random_edits(original, 0, 2),
        f"{generate_text(501, 90, 300)} {BENCHMARK_ITEM}",
        None,
        "",
    ]
    texts += [generate_text(502, 100_000, 300)]
    rows = [
        (doc_id, text, None, f"site{doc_id % 23}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[4], (None, generate_text(503, 40, 300), None, None, None)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA).withColumns(
            {name: lit("mine") for name in CONFLICTING_COLUMNS}
        ),
        "labels": spark.range(200).selectExpr("id AS doc_id", "int(id % 2) AS toxic"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus, tmp_path):
    tokens = corpus_pipeline.run(spark, corpus, str(tmp_path))
    tables = [spark.read.parquet(f"{corpus}/documents.parquet")]
    tables += [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        {row.doc_id for row in table.select("doc_id").collect()} for table in tables
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [set(range(1, 200, 2)), {200}, {202, 203}, {204}, set()]

    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    cleaned_rows = tables[-2].collect()
    assert [
        row.doc_id for row in cleaned_rows if COOKIE_NOTICE in (row.text or "")
    ] == [0]
    assert all(
        row.n_chars == len(row.text or "")
        for row in cleaned_rows
        if row.doc_id is not None
    )
    assert {row[name] for row in cleaned_rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
    assert (
        tokens.filter("round_trips AND n_tokens = size(token_ids)").count()
        == tokens.count()
        == len(ids_by_stage[-1])
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, corpus, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), corpus).collect() == []

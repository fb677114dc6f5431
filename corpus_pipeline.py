"""Convert raw documents to training tokens in a five-stage pipeline built on the ``tripgap.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Every stage accepts an empty table, nulls in any column and texts of any length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha2, struct

from tripgap.llm.batches import set_default_arrow_batch_size
from tripgap.llm.boilerplate import remove_boilerplate
from tripgap.llm.bpe import BytePairCodec
from tripgap.llm.decontamination import drop_contaminated
from tripgap.llm.near_duplicates import drop_near_duplicates
from tripgap.llm.queries import (
    RANK_FILE,
    TOXICITY_THRESHOLD,
    read_benchmark_items,
    read_corpus_table,
    build_toxicity_model,
)
from tripgap.llm.tokens import read_vocabulary
from tripgap.runtime import new_work_dir
from tripgap.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text scores as toxic. Null text is scored as empty, and duplicate rows get the same score."""
    set_default_arrow_batch_size(spark)
    return docs.filter(
        build_toxicity_model(spark, sf_dir).score(spark, docs["text"])
        < TOXICITY_THRESHOLD
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and recompute ``n_chars``.

    Rows that become blank are dropped. Rows with no lines removed, including blank and null ones, are unchanged.
    """
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "source", "text", struct("*").alias("row")),
        keep_first=True,
    )
    cleaned_df = cleaned_df.filter(r"n_removed_lines = 0 OR text RLIKE r'\S'")
    n_chars = expr("if(n_removed_lines = 0, row.n_chars, length(text))")
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group and per ID. Blank texts and null IDs are not treated as duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated by a benchmark item, including their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and whether the IDs decode back to its text.

    Null text is treated as empty.
    """
    codec = BytePairCodec(spark, read_vocabulary(RANK_FILE))
    digest = sha2(coalesce("text", lit("")), 256)
    return docs.select(
        "doc_id", digest.alias("digest"), codec.round_trip("text").alias("trip")
    ).selectExpr(
        "doc_id",
        "trip.token_ids",
        "CAST(size(trip.token_ids) AS bigint) AS n_tokens",
        "sha2(trip.decoded, 256) = digest AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet under ``output`` and read by the next stage.

    ``output`` must be a new directory. It defaults to one under ``spark.checkpoint.dir``.
    """
    output = output or new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output).agg(
        count("*"), F.sum("n_tokens")
    ).show()

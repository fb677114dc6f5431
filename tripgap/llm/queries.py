"""Predefined corpus queries that take ``(spark, data_dir)``. Each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from tripgap.llm.boilerplate import remove_boilerplate
from tripgap.llm.bpe import BytePairCodec
from tripgap.llm.chat import format_chats
from tripgap.llm.decontamination import (
    contamination_report,
    find_leaks,
    split_questions_and_answers,
)
from tripgap.llm.language_model import score_documents
from tripgap.llm.near_duplicates import SimilarityRules, find_near_duplicate_groups
from tripgap.llm.neighbours import find_nearest_neighbours
from tripgap.llm.sequence_files import SequenceLayout, read_documents, write_sequences
from tripgap.llm.tokens import TOKEN_ID_DTYPE, pack_token_ids, read_vocabulary
from tripgap.llm.toxicity import FactorizationMachine, train_toxicity
from tripgap.runtime import new_work_dir
from tripgap.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so other tools can reproduce it. A null id gives a null fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def build_toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train the toxicity model on the labelled documents, holding out fold 1 of 3 for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(assign_fold(3) != 1)
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at threshold 0.7, and whether its label was held out."""
    score = build_toxicity_model(spark, data_dir).score(spark, "text")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", assign_fold(3).eqNullSafe(1).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded bytes."""
    codec = BytePairCodec(spark, read_vocabulary(RANK_FILE))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", codec.round_trip("text", packed=True).alias("trip")
    ).selectExpr(
        "doc_id",
        f"octet_length(trip.token_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(trip.token_ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping those that are snapshots of another."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences, then read back each document's start offset, length and checksum."""
    output_dir = new_work_dir(spark, "sequences")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_sequences(
        docs, output_dir, read_vocabulary(TOKENIZER_FILE), SequenceLayout(EOS_TOKEN_ID)
    )
    return read_documents(spark, output_dir).select(
        "doc_id",
        "start",
        size("token_ids").cast("bigint").alias("n_tokens"),
        crc32(pack_token_ids("token_ids")).alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% similarity on four-word shingles) and whether it is kept."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityRules(shingle_words=4),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks benchmark items, with metrics for its strongest match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_benchmark_items(spark, data_dir))
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, returning each document's text and the number of lines removed."""
    return remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log probability. Of ten folds, fold 0 is held out and fold 1 tunes the weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_documents(
        docs, training=~assign_fold(10).eqNullSafe(0), deleted=assign_fold(10) == 1
    ).scores
    return scores.withColumn("trained_on", ~col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )

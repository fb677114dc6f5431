"""Synthetic texts and helpers for the corpus tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Null, empty, blank, unusual whitespace, contractions, multibyte characters, a special token literal, and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces \t tab\r\nand a line \n",
    "no  break　 wide  line\u0085 next \x1c unit\x00 nul",
    "it's  we've 'll I'M don't ' s",
    "Ünïcode É é è ß à 中文 😀😀 ١٢٣",
    "a <|endoftext|> b",
    "a" * 5_000,
    " " * 700 + "x" + "=" * 900 + "1234567890" * 50,
]


def generate_text(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import get_executed_plan
from tripgap.llm import queries
from tripgap.llm.boilerplate import (
    BoilerplateRules,
    line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)

SCHEMA = "doc_id bigint, source string, text string"


def reference_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, site, text in rows:
        for line in text.split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    for doc_id, site, text in rows:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if not line.strip(" \t\r")
            or len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        yield doc_id, site, "\n".join(kept_lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize(
    "keep_first, first_text, first_count",
    [(False, "a\n", 2), (True, "menu\na\n\nmenu", 0)],
)
def test_removes_lines_by_site_count_and_preserves_rows_and_columns(
    spark, keep_first, first_text, first_count
):
    rows = [
        (1, "x", "menu\na\n\nmenu"),
        (2, "y", " menu\r\n\nb"),
        (2, "y", " menu\r\n\nb"),
        (3, "", "menu"),
        (None, None, "menu\nours\n"),
        (5, "x", "ours\nours"),
        (6, "y", "ours\n\nMenu"),
        (7, "z", None),
        (8, "z", ""),
        (9, "z", "\n".join(["menu", "filler"] * 50_000)),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(0) for name in ("row", "row_key", "kept")}
    )
    cleaned_df = remove_boilerplate(
        docs, rules=BoilerplateRules(min_sites=3), keep_first=keep_first
    )
    assert cleaned_df.columns == [*docs.columns, "n_removed_lines"]
    assert cleaned_df.select("doc_id", "text", "n_removed_lines").orderBy(
        "doc_id"
    ).collect() == [
        (None, "ours\n", 1),
        (1, first_text, first_count),
        (2, "\nb", 1),
        (2, "\nb", 1),
        (3, "", 1),
        (5, "ours\nours", 0),
        (6, "ours\n\nMenu", 0),
        (7, None, 0),
        (8, "", 0),
        (9, "\n".join(["filler"] * 50_000), 50_000),
    ]


def test_site_counts_near_threshold_are_exact(spark):
    rng = random.Random(0)
    site_counts = [5, *range(295, 306), 2_000]
    rows = [
        (0, f"site{site}", f"line {count}")
        for count in site_counts
        for site in rng.sample(range(9_000), count)
    ]
    occurrences = line_occurrences(spark.createDataFrame(rows, SCHEMA))
    actual = (
        find_boilerplate_lines(
            occurrences, BoilerplateRules(min_sites=300, sketch_bits=7)
        )
        .orderBy("n_sites")
        .collect()
    )
    assert [(row.n_sites, row.exact) for row in actual[:-1]] == [
        (count, True) for count in range(300, 306)
    ]
    assert not actual[-1].exact and actual[-1].n_sites == pytest.approx(2_000, rel=0.4)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_reference_without_python_udfs(spark, data_dir):
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "source", "text")
        .collect()
    )
    result = queries.without_boilerplate(spark, data_dir)
    assert sorted(result.collect()) == sorted(reference_remove_boilerplate(rows, 10))
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )

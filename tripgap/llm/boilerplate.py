"""Remove boilerplate lines shared by many sites, such as cookie notices, licence lines and share buttons.

Raw frequency is a poor signal because a single site can repeat a line any number of times, so detection uses the
distinct site count. HyperLogLog sketches estimate it for all lines in one aggregation, and only lines with an
estimate near the threshold are counted exactly. Only built-in Spark functions are used.

Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines are never boilerplate.
Null sites are excluded from the site count.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripgap.runtime import materialize

_WHITE_SPACE = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class BoilerplateRules:
    """Boilerplate detection settings.

    A line that appears on at least ``min_sites`` sites is boilerplate. Each sketch has ``2 ** sketch_bits`` registers.
    """

    min_sites: int = 10
    sketch_bits: int = 10
    standard_errors: float = 6.0

    @property
    def doubtful(self) -> tuple[int, int]:
        """The inclusive range of estimates that are close enough to the threshold to require an exact count."""
        margin = (
            self.min_sites
            * self.standard_errors
            * 1.04
            / math.sqrt(2**self.sketch_bits)
        )
        return math.floor(self.min_sites - margin), math.ceil(self.min_sites + margin)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITE_SPACE))


def _row_key(docs: DataFrame) -> Column:
    """Build a surrogate join key, since ``doc_id`` may be null or duplicated."""
    return xxhash64(docs["doc_id"], docs["text"])


def line_occurrences(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per distinct line in each document, with ``line_hash``, ``site``, ``doc_id`` and ``row_key``."""
    distinct_lines = array_distinct(transform(_split_lines(docs["text"]), _trim_line))
    site = col(site) if isinstance(site, str) else site
    keyed = docs.select(
        "doc_id",
        _row_key(docs).alias("row_key"),
        site.cast("string").alias("site"),
        distinct_lines.alias("lines"),
    )
    lines = keyed.select(
        "doc_id", "row_key", "site", explode_outer("lines").alias("line")
    ).filter("line != ''")
    return lines.select(
        xxhash64("line").alias("line_hash"), "site", "doc_id", "row_key"
    )


def find_boilerplate_lines(
    occurrences: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return ``line_hash``, ``n_sites``, ``exact`` (false for estimates) and ``first_doc_id`` per boilerplate line.

    Sketches and exact counts are both partially aggregated before the shuffle, so even a line that appears in every
    document costs at most one sketch per task.
    """
    # Hash the sites first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(expr("nvl2(site, xxhash64(site), NULL)"), rules.sketch_bits)
    estimates = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("n_sites"),
        F.min("doc_id").alias("first_doc_id"),
    )
    low, high = rules.doubtful
    candidates = materialize(estimates.filter(col("n_sites") >= low))
    high_confidence = candidates.filter(col("n_sites") > high).withColumn(
        "exact", lit(False)
    )
    borderline = occurrences.join(
        candidates.filter(col("n_sites") <= high), "line_hash", "left_semi"
    )
    exact_counts = (
        materialize(borderline)
        .groupBy("line_hash")
        .agg(
            count_distinct("site").alias("n_sites"),
            F.min("doc_id").alias("first_doc_id"),
            lit(True).alias("exact"),
        )
    )
    return high_confidence.unionByName(
        exact_counts.filter(col("n_sites") >= rules.min_sites)
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    rules: BoilerplateRules = BoilerplateRules(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and count them in ``n_removed_lines``, keeping every row of ``docs``.

    With ``keep_first``, each line is retained in the document with the lowest ``doc_id`` that contains it, preserving
    one copy of a page mirrored across many sites. Other lines keep their order and exact bytes. Null text stays null,
    and text that is entirely boilerplate becomes empty. Duplicate rows and rows with null IDs are cleaned as usual.
    Other columns are preserved, but an existing ``n_removed_lines`` is overwritten. Empty input produces no rows.
    """
    occurrences = materialize(line_occurrences(docs, site))
    # Materialize both sides so that adaptive query execution can apply its skew join optimization to hot keys.
    matches = occurrences.join(
        materialize(find_boilerplate_lines(occurrences, rules)), "line_hash"
    )
    if keep_first:
        matches = matches.filter("doc_id IS NULL OR doc_id != first_doc_id")
    to_remove = matches.groupBy("row_key").agg(collect_set("line_hash").alias("hashes"))

    joined = docs.select(
        _row_key(docs).alias("row_key"), struct("*").alias("row")
    ).join(to_remove, "row_key", "left")
    lines = _split_lines(col("row.text"))
    has_boilerplate = col("hashes").isNotNull()
    retained_lines = F.filter(
        lines, lambda line: ~array_contains("hashes", xxhash64(_trim_line(line)))
    )
    joined = joined.withColumn("kept", when(has_boilerplate, retained_lines))
    cleaned_row = (
        col("row")
        .withField("text", coalesce(array_join("kept", "\n"), col("row.text")))
        .withField(
            "n_removed_lines",
            when(has_boilerplate, size(lines) - size("kept")).otherwise(0),
        )
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")

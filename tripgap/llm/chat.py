"""Deduplicate logged conversations by prefix and render them as training text.

A chat service that logs the full history with each request stores n snapshots of an n-turn conversation. Each turn is
assigned a rolling hash of the conversation up to that point. A conversation whose final hash matches a non-final hash
of another is a prefix of it, and is dropped with an anti-join. Only the remaining conversations are rendered.

Only built-in Spark functions are used, and no step collects a conversation of unbounded length into a single task.
Until rendering, turns are shuffled as digests rather than full text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    isnull,
    length,
    lit,
    md5,
    nullif,
    replace,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tripgap.operators.skew import partition_by_range, with_running_total
from tripgap.runtime import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + separator + text + closing + gap``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape template markers in ``text`` with a zero-width space so they are not mistaken for turn boundaries."""
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                text = replace(
                    text,
                    lit(marker),
                    lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}"),
                )
        return text


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with a null ``conv_id``, then add a ``digest`` of the role and text and a ``turn_key`` for joins."""
    df = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    df = df.withColumn(
        "digest", unhex(md5(concat_ws(" ", length("role"), "role", "text")))
    )
    return df.withColumn("turn_key", xxhash64("turn", "digest"))


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn's 1-based ``position`` and a ``prefix_hash`` of all roles and texts through that turn.

    Turns are ordered by ``turn``, which may have gaps. Nulls sort last, and ties are broken by role and a hash of the
    text. A null role or text is treated as an empty string. Rows with a null ``conv_id`` are dropped.
    """
    order_cols = ["unnumbered", "turn", "role", "digest"]
    df = (
        _prepare_turns(turns)
        .withColumn("unnumbered", isnull("turn"))
        .select("conv_id", "turn_key", *order_cols)
    )
    partitioned = partition_by_range(df.distinct(), "conv_id", *order_cols)
    numbered_turns = with_running_total(
        partitioned, "conv_id", order_cols, "position", lit(1)
    )
    # The rolling hash sums an 84-bit hash of each turn and its position, so 10 ** 12 turns fit in a decimal.
    hex_digest = md5(concat_ws(" ", "position", F.hex("digest")))
    high, low = (
        conv(substring(hex_digest, *span), 16, 10).cast("decimal(18, 0)")
        for span in ((1, 10), (11, 11))
    )
    turn_hash = (high * 16**11 + low).alias("step")
    numbered_turns = materialize(
        numbered_turns.select("conv_id", "range_no", "turn_key", "position", turn_hash)
    )
    hashed_turns = with_running_total(
        numbered_turns, "conv_id", ["position"], "prefix_hash", col("step")
    )
    return hashed_turns.select("conv_id", "turn_key", "position", "prefix_hash")


def maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a proper prefix of another.

    ``hashed_turns`` is the output of ``with_prefix_hashes``. Identical conversations are deduplicated, keeping the
    lowest ``conv_id``.
    """
    turn_counts = materialize(
        hashed_turns.groupBy("conv_id").agg(F.max("position").alias("n_turns"))
    )
    prefixes = materialize(
        hashed_turns.select("conv_id", "position", "prefix_hash").join(
            turn_counts, "conv_id"
        )
    )
    # Deduplicate both sides by hash so that a greeting shared by every conversation does not skew the join.
    proper_prefixes = (
        prefixes.filter("position < n_turns").select("prefix_hash").distinct()
    )
    by_final_hash = prefixes.filter("position = n_turns").groupBy(
        "prefix_hash", "n_turns"
    )
    deduplicated = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return deduplicated.join(proper_prefixes, "prefix_hash", "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Deduplicate and render the conversations in a log with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, the rendered ``text`` and ``loss_spans``. Each span holds
    the 0-based ``start`` and ``end`` character offsets of a message from a trained role, including the closing marker.
    Each conversation produces one row unless it exceeds ``part_turns`` turns, in which case it is split into
    consecutive parts numbered from 0. Nothing is truncated.

    See ``with_prefix_hashes`` for how nulls, ties and duplicate rows are handled. Turns with empty text are kept, and a
    missing role is rendered as ``template.missing_role``. Empty input produces no rows. Other columns are ignored.
    """
    hashed_turns = materialize(with_prefix_hashes(turns))
    positions = hashed_turns.drop("prefix_hash").join(
        materialize(maximal_conversations(hashed_turns)), "conv_id"
    )
    retained_turns = _prepare_turns(turns).join(positions, ["conv_id", "turn_key"])
    role = template.defused(
        coalesce(nullif("role", lit("")), lit(template.missing_role))
    )
    header = concat(lit(template.opening), role, lit(template.separator))
    rendered = concat(
        header, template.defused(col("text")), lit(template.closing + template.gap)
    )
    loss_offset = when(col("role").isin(*template.trained_roles), length(header))
    turn_struct = struct(
        "position", rendered.alias("text"), loss_offset.alias("learned_from")
    )
    part = expr(f"(position - 1) DIV {part_turns} AS part")
    sorted_turns = sort_array(collect_set(turn_struct)).alias("pieces")
    parts = retained_turns.groupBy("conv_id", part, "n_turns", "n_copies").agg(
        sorted_turns
    )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["length"] + turn["learned_from"]
        end = acc["length"] + length(turn["text"])
        span = struct(start.alias("start"), (end - len(template.gap)).alias("end"))
        spans = when(turn["learned_from"].isNull(), acc["spans"]).otherwise(
            array_append(acc["spans"], span)
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial_acc = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    loss_spans = aggregate("pieces", initial_acc, add_span)["spans"]
    return parts.withColumns(
        {"text": array_join("pieces.text", ""), "loss_spans": loss_spans}
    ).drop("pieces")

r"""Format conversations for training using only native Spark expressions.

A block is ``<|im_start|>role\n...<|im_end|>\n``. Consecutive turns with the same role are merged into one block,
delimited by ``<|im_sep|>`` so the original turns can be recovered. Text is escaped by inserting a backslash inside
every ``<|``, or one more if it already has some. This prevents marker injection and leaves all other text unchanged.
Roles are percent-encoded.

Turns are collected, sorted and merged per *fragment*, a range of turn numbers, so a very long conversation is spread
over many tasks. A range skewed by duplicate or null turn numbers is split further. A window over just the first and
last role of each fragment lets a block continue across fragment boundaries.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.operators.skew import join_group_summary
from txnsieve.scratch import materialize_to_parquet

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_FRAGMENT = 256
MAX_FRAGMENT_ROWS = 512
LAST_TURN = 2**63 - 1
BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


def escape(text: Column) -> Column:
    """Escape every ``<|`` so the text cannot contain a marker."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_fragments(turns_df: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation fragments.

    Returns ``conv_id``, ``fragment``, ``is_whole``, ``formatted`` and ``loss_spans``. Concatenating the texts in
    ``fragment`` order gives the full conversation; most fit in one fragment. The spans give the zero-based ``start``
    and ``length`` of each ``loss_role`` text, in code points within the fragment. The loss mask excludes markers.

    Null texts and roles are treated as empty, and null ids form one conversation. Null turn numbers sort last. Ties on
    turn number are ordered by role and text, and duplicate rows are kept as separate turns. A fragment never exceeds
    ``MAX_FRAGMENT_ROWS`` rows, regardless of duplicates. Other columns are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(LAST_TURN))
    normalized_df = turns_df.select(
        "conv_id",
        F.call_function("div", turn, F.lit(TURNS_PER_FRAGMENT)).alias("range"),
        turn.alias("turn"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    group_keys = {
        "conversation": F.struct("conv_id"),
        "fragment": F.struct("range", "section"),
    }
    by_fragment = (
        _with_sections(normalized_df).withColumns(group_keys).groupBy(*group_keys)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    blocks_df = by_fragment.agg(
        F.aggregate(sorted_turns, F.array().cast(BLOCKS_TYPE), _merge_turn).alias(
            "blocks"
        )
    )

    window = Window.partitionBy("conversation").orderBy("fragment")
    turn_role = F.struct("turn", "role")
    boundaries_df = by_fragment.agg(
        F.min(turn_role)["role"].alias("first"), F.max(turn_role)["role"].alias("last")
    ).select(
        "conversation",
        "fragment",
        F.lag("last").over(window).eqNullSafe(F.col("first")).alias("is_continued"),
        F.lead("first").over(window).eqNullSafe(F.col("last")).alias("runs_on"),
        (
            F.lag("last").over(window).isNull() & F.lead("first").over(window).isNull()
        ).alias("is_whole"),
    )
    parts_df = blocks_df.join(boundaries_df, ["conversation", "fragment"]).withColumn(
        "parts", _parts(loss_role)
    )
    text = F.array_join(
        F.transform(
            "parts", lambda part: F.concat(part["before"], part["text"], part["after"])
        ),
        "",
    )
    spans = _loss_spans(F.col("parts")).alias("loss_spans")
    return parts_df.select(
        "conversation.conv_id", "fragment", "is_whole", text.alias("formatted"), spans
    )


def assemble_conversations(fragments_df: DataFrame) -> DataFrame:
    """Return one row per conversation: ``conv_id``, ``formatted`` and the unescaped ``loss_text`` from its loss spans.

    Only multi-fragment conversations are shuffled again. Each row holds an entire conversation, so use the fragments
    directly if a conversation might be too large for one row.
    """

    def extract_span_text(span: Column) -> Column:
        return unescape(F.substring("formatted", span["start"] + 1, span["length"]))

    loss_text_df = fragments_df.withColumn(
        "loss_text", F.array_join(F.transform("loss_spans", extract_span_text), "")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("fragment", "formatted", "loss_text"))
    )
    agg_exprs = (
        F.array_join(sorted_fragments[name], "").alias(name)
        for name in ("formatted", "loss_text")
    )
    assembled_df = (
        loss_text_df.filter(~F.col("is_whole")).groupBy("conv_id").agg(*agg_exprs)
    )
    return (
        loss_text_df.filter("is_whole")
        .select(*assembled_df.columns)
        .union(assembled_df)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into the ``role`` and ``text`` of each original turn."""

    def parse_block(block: Column) -> Column:
        role = F.url_decode(block[0])
        body = F.substring_index(block[1], END, 1)
        texts = F.transform(F.split(body, re.escape(SEPARATOR)), unescape)
        return F.transform(
            texts, lambda text: F.struct(role.alias("role"), text.alias("text"))
        )

    blocks = F.filter(F.split(formatted, re.escape(START)), lambda _, i: i > 0)
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, "\n", 2)), parse_block
        )
    )


def _with_sections(df: DataFrame) -> DataFrame:
    """Add a ``section`` column that increases with row order in skewed ranges and is 0 in all other ranges."""
    group_keys = ["conv_id", "range"]
    default_section = F.lit(0).cast("bigint")
    skewed_ranges_df = materialize_to_parquet(
        df.groupBy(*group_keys).count().filter(F.col("count") > MAX_FRAGMENT_ROWS)
    )
    if skewed_ranges_df.isEmpty():
        return df.withColumn("section", default_section)
    joined_df = join_group_summary(df, skewed_ranges_df, group_keys, "count", "left")
    is_skewed = F.col("count").isNotNull()
    # The source partition id is a tiebreaker that lets the sort split identical rows, and is stable across retries.
    skewed_df = joined_df.filter(is_skewed).withColumn("origin", F.spark_partition_id())
    skewed_df = skewed_df.sort("conv_id", "turn", "role", "text", "origin").drop(
        "origin"
    )
    section = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(MAX_FRAGMENT_ROWS)
    )
    sectioned_df = materialize_to_parquet(skewed_df.withColumn("section", section))
    return (
        joined_df.filter(~is_skewed)
        .withColumn("section", default_section)
        .unionByName(sectioned_df)
        .drop("count")
    )


def _merge_turn(blocks: Column, turn: Column) -> Column:
    """Append a turn to the last block if the roles match; otherwise start a new block."""
    last_block = F.try_element_at(blocks, F.lit(-1))
    text = escape(turn["text"])
    extended_block = last_block.withField(
        "texts", F.array_append(last_block["texts"], text)
    )
    new_block = F.struct(turn["role"].alias("role"), F.array(text).alias("texts"))
    merged_blocks = F.array_append(
        F.slice(blocks, 1, F.size(blocks) - 1), extended_block
    )
    return F.when(last_block["role"] == turn["role"], merged_blocks).otherwise(
        F.array_append(blocks, new_block)
    )


def _parts(loss_role: str) -> Column:
    """Return each text in the fragment's ``blocks`` with its prefix marker, suffix marker and loss flag."""

    def build_block_parts(block: Column, block_index: Column) -> Column:
        needs_header = (block_index > 0) | ~F.col("is_continued")
        needs_end_marker = (block_index < F.size("blocks") - 1) | ~F.col("runs_on")
        header = F.concat(F.lit(START), F.url_encode(block["role"]), F.lit("\n"))
        return F.transform(
            block["texts"],
            lambda text, i: F.struct(
                F.when(needs_header & (i == 0), header)
                .otherwise(SEPARATOR)
                .alias("before"),
                text.alias("text"),
                F.when(needs_end_marker & (i == F.size(block["texts"]) - 1), END)
                .otherwise("")
                .alias("after"),
                (block["role"] == loss_role).alias("has_loss"),
            ),
        )

    return F.flatten(F.transform("blocks", build_block_parts))


def _loss_spans(parts: Column) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc["position"] + F.length(part["before"])
        length = F.length(part["text"]).cast("bigint")
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(part["has_loss"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + F.length(part["after"])).alias("position"),
            spans.alias("spans"),
        )

    initial_value = F.struct(
        F.lit(0).cast("bigint").alias("position"),
        F.array().cast(SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(parts, initial_value, accumulate_spans, lambda acc: acc["spans"])

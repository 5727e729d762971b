"""Render a dialogue once per participant, with that participant as the assistant and a loss mask over their turns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from resultframe.llm.expressions import (
    evaluate_once,
    let,
    prefix_scan,
    span,
    text_or_empty,
)
from resultframe.operators.joins import lookup_join
from resultframe.operators.positions import with_offset

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", part_bytes: int | None = None
) -> DataFrame:
    """Return one row per conversation and participant, with conv_id, speaker, part, n_turns, text and mask.

    ``turns_df`` needs conv_id, turn, text and ``speaker_col``; other columns are ignored. In ``text``, the row's
    speaker is the assistant and all others are named users. System turns keep their role and get no row of their own.
    ``mask`` lists the (start, end) code point spans to train on: the speaker's own messages and their end tokens.

    By default each row holds the whole dialogue as part 0. For longer dialogues, ``part_bytes`` splits them at turn
    boundaries so that no task holds an entire one. Part n contains the turns that start in the n-th ``part_bytes``
    range of text, preceded by the first system turn if it came earlier. Each part has one row per participant in it.

    Turns are ordered by number (nulls last), then by speaker and text; duplicates are kept. Null text is treated as
    empty, a null speaker becomes "unknown", rows with a null conv_id form one conversation, and empty input returns
    no rows. Special tokens inside a text or name have their pipes removed, so content cannot inject another turn.
    """
    if part_bytes is not None and part_bytes < 1:
        raise ValueError("part_bytes must be at least 1")
    turn_struct = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce(col(speaker_col), lit(UNKNOWN)).alias("speaker"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(
        struct("conv_id").alias("conversation"), turn_struct.alias("said")
    )
    keyed_df = (
        keyed_df.withColumn("part", lit(0).cast("long"))
        if part_bytes is None
        else _assign_parts(keyed_df, part_bytes)
    )
    grouped_df = keyed_df.groupBy("conversation", "part").agg(
        sort_array(collect_list("said")).alias("turns")
    )
    perspectives_df = grouped_df.withColumn(
        "speaker", explode(array_remove(array_distinct(col("turns.speaker")), SYSTEM))
    )
    rendered_df = perspectives_df.withColumn(
        "rendered", evaluate_once(_render_dialogue(col("turns"), col("speaker")))
    )
    return rendered_df.select(
        "conversation.conv_id",
        "speaker",
        "part",
        size("turns").alias("n_turns"),
        "rendered.*",
    )


def _assign_parts(keyed_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a ``part``, counting one extra byte per turn, and copy the first system turn to later parts."""
    offsets_df = with_offset(
        keyed_df, "offset", ["conversation", "said"], octet_length("said.text") + 1
    )
    system_prompt = F.min(
        when(col("said.speaker") == SYSTEM, struct("offset", "said"))
    ).alias("prompt")
    starts_df = offsets_df.groupBy("conversation").agg(
        F.min("offset").alias("start"), system_prompt
    )
    joined_df = lookup_join(offsets_df, starts_df, ["conversation"], ["offset"])
    parts_df = joined_df.withColumn("part", expr(f"(offset - start) DIV {part_bytes}"))
    later_parts_df = parts_df.filter(f"part > (prompt.offset - start) DIV {part_bytes}")
    prompts_df = later_parts_df.select("conversation", "prompt.said", "part").distinct()
    return parts_df.select("conversation", "said", "part").union(prompts_df)


def _render_dialogue(turns: Column, assistant: Column) -> Column:
    def render_message(turn: Column) -> Column:
        name = regexp_replace(_escape_special_tokens(turn["speaker"]), r"\s", "-")
        is_assistant = turn["speaker"] == assistant
        role = when(is_assistant, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
        body = concat(_escape_special_tokens(turn["text"]), lit(TURN_END))
        header = concat(
            lit(TURN_START), role.otherwise(concat(lit("user name="), name)), lit("\n")
        )
        return struct(
            concat(header, body, lit("\n")).alias("text"),
            when(is_assistant, length(body)).alias("own"),
        )

    def build_text_and_mask(messages: Column) -> Column:
        end_offsets = prefix_scan(
            transform(messages, lambda message: length(message["text"]))
        )
        body_spans = zip_with(
            messages,
            end_offsets,
            lambda message, end: span(end - 1 - message["own"], end - 1),
        )
        mask = F.filter(body_spans, lambda body_span: body_span["start"].isNotNull())
        return struct(
            array_join(messages["text"], "").alias("text"), mask.alias("mask")
        )

    return let(transform(turns, render_message), build_text_and_mask)


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")

"""Chat formatting by prefix-target expansion: one training example for each assistant turn.

Each turn is formatted as ``<turn><role>user</role>text</turn>`` followed by a newline. Any of these four markers
in a role or text is escaped by adding a backslash after its ``<``, even if it already has backslashes there. Unescaped
markers are therefore always structural, escaping is lossless, and all other text is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from yieldgap.llm.frames import text_or_empty

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"
MARKER_SUFFIX_PATTERN = r"(\\*/?(?:turn|role)>)"
EXAMPLES_PER_SLICE = 16


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + MARKER_SUFFIX_PATTERN, "<$1")


def expand_replies(
    conversations: DataFrame, target_role: str = "assistant", keep_tail: bool = False
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into examples that each end with a single trainable reply.

    Returns ``conv_id``, ``n_turns`` (the example's turn count, which also orders a conversation's examples),
    ``is_whole`` (whether it contains all turns), ``text``, and the loss mask as a zero-based ``loss_start`` and a
    ``loss_length`` in code points. The mask covers the reply text and excludes markers. Turns after the last reply
    are dropped unless ``keep_tail`` is set, which adds an example for them with an empty mask.

    Turns are ordered by ``turn`` (nulls last), then role and text. A null role or text is treated as empty,
    duplicate rows are separate turns, and rows with a null ``conv_id`` form one conversation. Each example includes
    all earlier turns, so a conversation must fit in one row. The total size of its examples grows quadratically,
    so they are distributed across tasks.
    """
    transcripts = _build_transcripts(conversations, target_role, keep_tail).filter(
        size("targets") > 0
    )
    first_slices = transcripts.withColumn(
        "targets", F.slice("targets", 1, EXAMPLES_PER_SLICE)
    )
    examples = first_slices.unionByName(
        _distribute_remaining_slices(transcripts)
    ).select("conv_id", "transcript", inline("targets"))
    text = left("transcript", col("end").cast("int")).alias("text")
    return examples.select(
        "conv_id", "n_turns", "is_whole", text, "loss_start", "loss_length"
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of unescaped ``(role, text)`` structs."""
    raw_turns = array_remove(split(text, TURN_END), "")

    def parse_turn(raw_turn: Column) -> Column:
        role = substr(substring_index(raw_turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(raw_turn, ROLE_END, -1)).alias("text"),
        )

    return transform(raw_turns, parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substr(
            "text", (col("loss_start") + 1).cast("int"), col("loss_length").cast("int")
        )
    )


def audit(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to reconcile the examples with their source.

    Turns are hashed as role, newline, text, newline. They are parsed from the ``is_whole`` example, which
    ``keep_tail`` guarantees exists. The loss text concatenates the trainable text of all examples in order.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    reply = struct("n_turns", trainable_text().alias("text"))
    parsed = examples.select(
        "conv_id",
        turns.alias("turns"),
        reply.alias("reply"),
        length("text").alias("chars"),
    )
    loss_text = array_join(sort_array(collect_list("reply")).text, "")
    return parsed.groupBy("conv_id").agg(
        F.max(size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _distribute_remaining_slices(transcripts: DataFrame) -> DataFrame:
    """Repartition the target slices after a conversation's first, each with only the transcript prefix it needs."""
    slice_starts = sequence(
        lit(EXAMPLES_PER_SLICE + 1), size("targets"), lit(EXAMPLES_PER_SLICE)
    )
    slices = transform(
        slice_starts, lambda start: F.slice("targets", start, EXAMPLES_PER_SLICE)
    )
    long_transcripts = transcripts.filter(size("targets") > EXAMPLES_PER_SLICE)
    exploded = long_transcripts.select(
        "conv_id", "transcript", posexplode(slices).alias("slice_no", "targets")
    )
    prefix = left("transcript", element_at("targets", -1)["end"].cast("int"))
    return (
        exploded.withColumn("transcript", prefix)
        .repartition("conv_id", "slice_no")
        .drop("slice_no")
    )


def _build_transcripts(
    conversations: DataFrame, target_role: str, keep_tail: bool
) -> DataFrame:
    """Format each conversation once and record the end offset and loss mask of each of its examples."""
    turns = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = col("role") == target_role
    body = escape(col("text"))
    formatted = concat(
        lit(TURN_START), escape(col("role")), lit(ROLE_END), body, lit(TURN_END)
    )
    turns_with_offsets = turns.select(
        "conv_id",
        "role",
        formatted.alias("formatted"),
        count("*").over(running_window).alias("n_turns"),
        lead("role").over(turn_window).isNull().alias("is_whole"),
        F.sum(length(formatted)).over(running_window).alias("end"),
        when(is_reply, length(body)).otherwise(0).cast("long").alias("loss_length"),
    )
    loss_start = (col("end") - len(TURN_END) - col("loss_length")).alias("loss_start")
    target = struct("n_turns", "is_whole", "end", loss_start, "loss_length")
    ends_example = is_reply | (col("is_whole") & keep_tail)
    sorted_turns = sort_array(collect_list(struct("n_turns", "formatted")))["formatted"]
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(sorted_turns, "").alias("transcript"),
        sort_array(collect_list(when(ends_example, target))).alias("targets"),
    )

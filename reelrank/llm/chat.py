"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each turn is rendered as ``### role: text</turn>`` plus a newline. Delimiters inside roles and texts
are escaped, so content cannot inject a turn and every example can be parsed back losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.skew import union_all, get_compute_heavy_partition_count

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Escape in this order and unescape in reverse, so a backslash always starts an escape sequence.
TEXT_ESCAPES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e"}
ROLE_ESCAPES = TEXT_ESCAPES | {":": "\\c"}

EXAMPLES_PER_BLOCK = 32


def build_prefix_examples(
    turns: DataFrame,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_block: int = EXAMPLES_PER_BLOCK,
) -> DataFrame:
    """Build one example per reply in ``turns`` (conv_id, turn, role, text), with all prior turns.

    Returns conv_id, example (zero-based), text, loss_start, loss_end, is_last and is_spread. The
    loss mask is ``text[loss_start:loss_end]`` in code points and covers only the final reply.
    Turns after the last reply have no training target and are dropped, unless ``keep_unanswered``
    is set, which adds an example containing the whole conversation with an empty mask.

    Turns are ordered by number, nulls last, then by role and text. Null roles and texts are treated
    as empty, duplicate rows become repeated turns, and rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input produces no examples. Each example is
    one row, so a conversation must fit in a single row. Examples from long conversations are
    distributed across tasks in blocks and flagged with is_spread.
    """
    conversations = _render_conversations(turns, trainable_role)
    if keep_unanswered:
        end = F.length("text").cast("long")
        is_answered = F.try_element_at("spans", F.lit(-1))["end"].eqNullSafe(end)
        padded_spans = F.array_append("spans", _span(end, end, end))
        conversations = conversations.withColumn(
            "spans", F.when(is_answered, F.col("spans")).otherwise(padded_spans)
        )
    conversations = conversations.withColumn("examples", F.size("spans"))
    is_long = F.col("examples") > examples_per_block
    block_starts = F.sequence(
        F.lit(0), F.col("examples") - 1, F.lit(examples_per_block)
    )
    long_blocks = (
        conversations.where(is_long)
        .withColumn("first", F.explode(block_starts))
        .withColumn("spans", F.slice("spans", F.col("first") + 1, examples_per_block))
        .repartition(get_compute_heavy_partition_count(turns), "conv_id", "first")
        .withColumn("is_spread", F.lit(True))
    )
    single_block_cols = {"first": F.lit(0), "is_spread": F.lit(False)}
    blocks = (
        conversations.where(~is_long)
        .withColumns(single_block_cols)
        .unionByName(long_blocks)
    )
    example_index = F.col("first") + F.col("place")
    return blocks.select("*", F.posexplode("spans").alias("place", "span")).select(
        "conv_id",
        example_index.alias("example"),
        F.left("text", F.col("span.end").cast("int")).alias("text"),
        "span.loss_start",
        "span.loss_end",
        (example_index == F.col("examples") - 1).alias("is_last"),
        "is_spread",
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_END)
        role = F.substr(
            turn, F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1
        )
        body = F.substr(turn, role_end + len(ROLE_END))
        return F.struct(
            _unescape(role, ROLE_ESCAPES).alias("role"),
            _unescape(body, TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_loss_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Extract and unescape the substring covered by the loss mask."""
    loss_text = F.substr(
        text, (loss_start + 1).cast("int"), (loss_end - loss_start).cast("int")
    )
    return _unescape(loss_text, TEXT_ESCAPES)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples into per-conversation digests for validation against the source turns.

    Turns come from the last example, the loss text concatenates all masked spans in order, and
    formatted_chars is the total length of all examples. Conversations not flagged is_spread are
    aggregated separately so that Spark can avoid shuffling them again.
    """
    is_spread = F.col("is_spread")
    return union_all(
        _compute_conversation_digests(examples.where(condition))
        for condition in (~is_spread, is_spread)
    )


def _compute_conversation_digests(examples: DataFrame) -> DataFrame:
    text = F.col("text")
    parsed = examples.withColumn("turns", F.when(F.col("is_last"), parse_turns(text)))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    per_example = parsed.select(
        "conv_id",
        "example",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        extract_loss_text(text, F.col("loss_start"), F.col("loss_end")).alias(
            "trained"
        ),
        F.length(text).alias("chars"),
    )
    loss_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("example", "trained"))).trained, ""
    )
    return per_example.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _render_conversations(turns: DataFrame, trainable_role: str) -> DataFrame:
    """Render each conversation as a single string, with the span of every reply."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    partitioned = turns.select("conv_id", "turn", role, text).repartition("conv_id")
    escaped = partitioned.withColumn("body", _escape(F.col("text"), TEXT_ESCAPES))
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), ROLE_ESCAPES), F.lit(ROLE_END)
    )
    rendered = F.concat(header, "body", F.lit(TURN_END))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = escaped.withColumn(
        "end", F.sum(F.length(rendered)).over(cumulative_window)
    )
    loss_end = F.col("end") - len(TURN_END)
    span = _span(F.col("end"), loss_end - F.length("body"), loss_end)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered.alias("rendered")))
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns.rendered, "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == trainable_role, span))
        ).alias("spans"),
    )


def _span(end: Column, loss_start: Column, loss_end: Column) -> Column:
    return F.struct(
        end.alias("end"), loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(text, {escaped: raw for raw, escaped in reversed(escapes.items())})

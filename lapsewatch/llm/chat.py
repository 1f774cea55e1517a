"""Format conversations for training: one example per assistant turn, with all earlier turns as context.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and another newline. In roles and
texts, ``<|`` is escaped by inserting a backslash between the two characters; pairs already separated by backslashes
get one more. This prevents control string injection, is reversible, and leaves other text unchanged. Only built-in
Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.staging import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_TARGETS_PER_TASK_ROW = 32


def escape_control_strings(text: Column) -> Column:
    """Escape control strings so they cannot be parsed as turn markers."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_control_strings(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Escape control strings and percent-encode ``%`` and newlines, since a role must fit on one line."""
    return escape_control_strings(
        F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    )


def _unescape_role(role: Column) -> Column:
    return F.replace(
        F.replace(unescape_control_strings(role), F.lit("%0A"), F.lit("\n")),
        F.lit("%25"),
        F.lit("%"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role, rest = (F.split(turn, "\n", 2)[i] for i in (0, 1))
        body = F.left(rest, F.length(rest) - len(TURN_END) - 1)
        return F.struct(
            _unescape_role(role).alias("role"),
            unescape_control_strings(body).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape_control_strings(
        F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    )


def expand_conversations(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    train_end_marker: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns`` and the formatted ``text``. The loss mask covers only the reply: the
    zero-based code point range ``[loss_start, loss_end)``, including the end marker if ``train_end_marker`` is set.
    ``is_whole`` flags the example that contains the entire conversation. With ``keep_unanswered``, a conversation that
    ends with another role also gets such an example, with an empty mask and ``trainable`` set to false.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces no examples.

    A conversation must fit in one row because its last example contains all of it. Its examples need not fit in one
    task: their total size is quadratic in its length, so long conversations are expanded across multiple tasks.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = text_or_empty()
    normalized_turns = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_turn = F.concat(
        F.lit(TURN_START),
        _escape_role(F.col("role")),
        F.lit("\n"),
        "body",
        F.lit(f"{TURN_END}\n"),
    )
    turns_with_offsets = (
        normalized_turns.withColumn("body", escape_control_strings(F.col("text")))
        .withColumn("written", formatted_turn)
        .select(
            "conv_id",
            "written",
            F.row_number().over(turn_window).alias("n_turns"),
            F.sum(F.length("written")).over(cumulative_window).alias("end"),
            (F.col("role") == target_role).alias("trainable"),
            F.lead(F.lit(False), 1, True).over(turn_window).alias("is_whole"),
            F.length("body").alias("n_reply"),
        )
    )

    is_target = F.col("trainable") | (F.col("is_whole") & F.lit(keep_unanswered))
    target = F.when(
        is_target, F.struct("n_turns", "end", "trainable", "is_whole", "n_reply")
    )
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written"))).written, ""
        ).alias("text"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )
    chunk_size = _TARGETS_PER_TASK_ROW
    is_long = F.size("targets") > chunk_size
    target_chunks = F.expr(
        f"explode(transform(sequence(1, size(targets), {chunk_size}), first -> slice(targets, first, {chunk_size})))"
    )
    repartitioned = (
        conversations.filter(is_long)
        .withColumn("targets", target_chunks)
        .repartition("conv_id", F.col("targets")[0])
    )
    examples = (
        conversations.filter(~is_long)
        .union(repartitioned)
        .select("conv_id", "text", F.inline("targets"))
    )

    reply_end = f"end - {len(TURN_END) + 1}"
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "left(text, end) AS text",
        f"if(trainable, {reply_end} - n_reply, end) AS loss_start",
        f"if(trainable, {reply_end} + {len(TURN_END) * train_end_marker}, end) AS loss_end",
        "trainable",
        "is_whole",
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from formatted examples to detect data loss or incorrect masks.

    ``n_turns`` and ``turns_sha256`` describe the full-conversation example, hashing each role and text followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover all masked text in turn order. ``formatted_chars`` is the total
    length of all examples.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
    ).select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_parsed"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("n_turns", extract_masked_text().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    replies = F.array_join(F.sort_array(F.collect_list("reply")).text, "")
    return parsed.groupBy("conv_id").agg(
        F.max("n_parsed").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )

"""Build chat training examples: one per assistant reply, with all preceding turns as context.

Each turn is formatted as ``<s>[role] text</s>``. Delimiter characters in roles and texts are escaped as
character references, which prevents turn injection and lets every text round-trip exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restockery.llm.tables import sanitize_text

TURN_START = "<s>["
ROLE_END = "] "
TURN_END = "</s>"
# Applied in order; the ampersand must come first to avoid double escaping.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "]": "&#93;"}

_EXAMPLES_PER_CHUNK = 32


def escape(text: Column) -> Column:
    """Replace ampersands and delimiter characters in ``text`` with character references."""
    for character, reference in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(reference))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by ``escape``."""
    for character, reference in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def parse_turns(transcript: Column) -> Column:
    """Parse a formatted transcript into an array of structs with ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_END)
        role = F.substr(
            turn, F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substr(turn, role_end + len(ROLE_END))).alias("text"),
        )

    return F.transform(F.array_remove(F.split(transcript, TURN_END), ""), parse_turn)


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build one transcript per conversation, with the end offset and reply length of each example."""
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    formatted = sanitized.withColumn("body", escape(F.col("text"))).withColumn(
        "written",
        F.concat(
            F.lit(TURN_START),
            escape(F.col("role")),
            F.lit(ROLE_END),
            "body",
            F.lit(TURN_END),
        ),
    )
    with_offsets = formatted.select(
        "conv_id",
        "written",
        (F.col("role") == target_role).alias("trainable"),
        F.when(F.col("role") == target_role, F.length("body"))
        .otherwise(0)
        .alias("loss_length"),
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length("written"))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("end"),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
    )
    is_target = F.col("trainable") | (F.col("is_last") & F.lit(keep_unanswered))
    target = F.struct("n_turns", "end", "loss_length", "trainable", "is_last")
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        F.collect_list(F.when(is_target, target)).alias("targets"),
    )


def _distribute_examples(transcripts: DataFrame) -> DataFrame:
    """Chunk and repartition long conversations' examples to avoid skew: output size is quadratic in turn count."""
    is_long = F.size("targets") > _EXAMPLES_PER_CHUNK
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_CHUNK))
    chunks = transcripts.filter(is_long).withColumn("first", F.explode(chunk_starts))
    chunks = chunks.withColumn(
        "targets", F.slice(F.sort_array("targets"), F.col("first"), _EXAMPLES_PER_CHUNK)
    )
    return transcripts.filter(~is_long).unionByName(
        chunks.repartition("conv_id", "first").drop("first")
    )


def build_prefix_target_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output ``text`` holds the first ``n_turns`` turns. Loss applies only to the last reply, which spans
    the zero-based code point range [``loss_start``, ``loss_end``). ``is_last`` marks examples that cover the
    whole conversation. ``keep_unanswered`` adds an example with ``trainable`` set to false for each
    conversation that ends with another role, so that no turn is dropped.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. Each example is a single row, so a whole conversation must fit in one row.
    """
    transcripts = _distribute_examples(
        _build_transcripts(turns, target_role, keep_unanswered)
    )
    loss_end = F.col("end") - len(TURN_END)
    return transcripts.select("conv_id", "transcript", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", F.col("end").cast("int")).alias("text"),
        (loss_end - F.col("loss_length")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "trainable",
        "is_last",
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples built with ``keep_unanswered`` and compute checksums to reconcile against the source.

    Returns one row per conversation: the turn count and the SHA-256 of the newline-terminated roles and texts;
    the length and SHA-256 of all loss spans in turn order; and the total length and count of the examples.
    """
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    parsed = examples.select(
        "conv_id",
        F.struct(
            "n_turns", unescape(F.substr("text", start + 1, end - start)).alias("text")
        ).alias("reply"),
        F.length("text").alias("chars"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    hashed = parsed.withColumns(
        {"digest": F.sha2(F.array_join(lines, ""), 256), "turns": F.array_size("turns")}
    )
    return hashed.groupBy("conv_id").agg(
        F.max("turns").cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.sum(F.length("reply.text")).alias("loss_chars"),
        F.sha2(
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], ""), 256
        ).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )

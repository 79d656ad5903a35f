"""Chat training text from every speaker's point of view.

A dialogue with several speakers is rendered once per speaker: that speaker's
turns become the assistant's and are trained on, all others are users named
after their speaker, and system turns stay as they are.  Each turn is one row, so
a dialogue of any length is spread over many tasks; the rows of a rendering,
joined in order, are its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
UNNAMED = "unknown"


def _plain(value: F.Column) -> F.Column:
    """Text in which nothing looks like a turn mark."""
    return F.replace(F.coalesce(value.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_speakers(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                    speaker_col: str = "role", text_col: str = "text", system: str = "system") -> DataFrame:
    """``(conversation_col, perspective, turn_col, role, name, segment, train_from, train_to)``.

    Order a rendering by ``turn_col``, ``name`` and ``segment``.  Characters
    ``train_from`` (included) to ``train_to`` (not included) of a segment are
    trained on; both are 0 for turns of others.  A null speaker is called
    "unknown", a null text is an empty turn, and turns with a null conversation
    form one conversation.  A turn repeated in every column counts once.  A
    conversation that holds only system turns has no speaker and no rendering.
    """
    said = turns.select(
        F.col(conversation_col).alias("conv"), F.col(turn_col).alias("at"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNNAMED)).alias("speaker"),
        F.col(text_col).alias("said")).distinct()
    speakers = (said.where(F.col("speaker") != system).select(F.col("conv").alias("c"), F.col("speaker").alias("perspective"))
                .distinct())
    own, is_system = F.col("speaker") == F.col("perspective"), F.col("speaker") == system
    role = F.when(own, "assistant").when(is_system, "system").otherwise("user")
    name = F.when(~own & ~is_system, F.col("speaker"))
    named = F.when(name.isNotNull(), F.concat(F.lit(" "), _plain(name))).otherwise("")
    head = F.concat(F.lit(OPEN), role, named, F.lit("\n"))
    body = F.concat(_plain(F.col("said")), F.lit(CLOSE))
    return (said.join(speakers, F.col("conv").eqNullSafe(F.col("c")))
            .select(F.col("conv").alias(conversation_col), "perspective", F.col("at").alias(turn_col), role.alias("role"),
                    name.alias("name"), F.concat(head, body, F.lit("\n")).alias("segment"),
                    F.when(own, F.length(head)).otherwise(0).alias("train_from"),
                    F.when(own, F.length(head) + F.length(body)).otherwise(0).alias("train_to")))

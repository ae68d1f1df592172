"""Chat training text from every participant's perspective.

Each dialogue is rendered once for every participant: that speaker becomes the
assistant whose words are trained on, the others become named users. Messages
stay rows of their own, so a conversation of any length is never gathered in
one place; ordered by turn they form the training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def perspective_messages(messages: DataFrame) -> DataFrame:
    """Render (conv_id, turn, role, text) once for each participant of a conversation.

    Every role but ``system`` is a participant; system messages keep their role
    in all perspectives, and a conversation of system messages alone has one
    perspective, null. Returns conv_id, perspective, turn, speaker, rendered,
    and train_from and train_to: the characters of ``rendered`` to train on,
    from the first of the assistant's words to the end mark, or null where
    nothing is trained on. A null role reads as ``unknown``, a null text as
    empty, and messages without a conv_id form one conversation. Repeated rows
    stay repeated, other columns are dropped. Marks that occur inside a text
    are broken by a space so that they end no message early.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = rows.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct()
    rows = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")

    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    header = F.when(own, F.lit("assistant")).when(F.col("speaker") == SYSTEM, F.lit(SYSTEM)).otherwise(F.concat(F.lit("user name="), plain("speaker")))
    header = F.concat(F.lit(START), header, F.lit("\n"))
    body = F.concat(plain("text"), F.lit(END))
    start = F.when(own, F.char_length(header))
    return rows.select(
        "conv_id", "perspective", "turn", "speaker", F.concat(header, body, F.lit("\n")).alias("rendered"),
        start.alias("train_from"), (start + F.char_length(body)).alias("train_to"),
    )


def plain(column: str) -> Column:
    """The column's text with the marks of the format broken by a space."""
    return F.replace(F.col(column), F.lit("<|im_"), F.lit("<| im_"))

"""Format conversations for training, with a loss mask and attachments, in SQL functions alone.

A message is a list of typed parts: text, image, audio or document.  Each part is visited in
order: a text is escaped, an attachment becomes a placeholder and is recorded with its
reference and the number of tokens it expands to.  The n-th placeholder of a conversation
belongs to its n-th attachment.  Escaping keeps the template's control strings out of texts,
and unescaping restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control strings all start with "<|", which no escaped text holds.
TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"
# Tokens per unit of an attachment: image tiles, seconds of audio, pages of a document.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 512.0}


def escape(text: Column) -> Column:
    """Nothing of a text can be read as a control string, also not together with what stands before it."""
    safe = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(safe.startswith("|"), F.concat(F.lit("\\"), safe)).otherwise(safe)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_parts(text: Column) -> Column:
    """The parts of a message that is text alone."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(PARTS)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _visit(part: Column) -> Column:
    return (F.when(_is_attachment(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))))


def _attachment(part: Column) -> Column:
    rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    units = F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    F.ceil(F.element_at(rates, part["kind"]) * units).cast("long").alias("tokens"))


def format_conversations(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", parts_col: str = "parts",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``<id_col>, formatted, loss_spans, attachments``.

    Messages follow their turn number (null first; ties by role, then content; repeated rows
    all stay).  Null roles, texts and part lists are empty; a part of unknown kind is a text.
    ``loss_spans`` are the character positions (start, end exclusive) of the trained role's
    messages.  ``attachments`` lists ``kind, ref, tokens`` in the order of the placeholders; an
    attachment without a number of units counts as one unit.
    """
    parts = F.coalesce(F.col(parts_col).cast(PARTS), F.array().cast(PARTS))
    role = F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    visited = messages.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), (role == trained_role).alias("trained"),
        F.concat(F.lit(TURN), escape(role), F.lit(BODY)).alias("head"),
        F.array_join(F.transform(parts, _visit), "").alias("body"),
        F.transform(F.filter(parts, _is_attachment), _attachment).alias("attachments"))
    # The window and the grouping share one shuffle.
    earlier = (Window.partitionBy("id").orderBy("turn", "head", "body")
               .rowsBetween(Window.unboundedPreceding, -1))
    size = F.length("head") + F.length("body") + len(END)
    placed = visited.withColumn("at", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    start = F.col("at") + F.length("head")
    turns = placed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(END)).alias("formatted"), "trained", start.alias("start"),
        (start + F.length("body")).alias("end"), "attachments"))).alias("turns"))
    return turns.select(
        F.col("id").alias(id_col),
        F.array_join(F.transform("turns", lambda t: t["formatted"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]),
                    lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` turns of a formatted conversation, unescaped (placeholders stay)."""
    def read(turn: Column) -> Column:
        body = F.substring_index(turn, BODY, -1)
        return F.struct(unescape(F.substring_index(turn, BODY, 1)).alias("role"),
                        unescape(F.substring(body, F.lit(1), F.length(body) - len(END))).alias("text"))

    pieces = F.split(formatted, r"\Q" + TURN + r"\E")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), read)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")

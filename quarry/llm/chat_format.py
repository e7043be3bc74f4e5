"""Render conversations into one training string each, and prove that they can be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Hide control strings: ``<|`` becomes ``<\\|``, and what looks escaped already gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*n?)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``; ``<n|`` stands for a line break in a role."""
    return F.regexp_replace(F.replace(text, F.lit("<n|"), F.lit("\n")), r"<\\(\\*n?)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<n|"))


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """Read a formatted conversation back into an array of ``(role, text)``.

    The grammar is ``(START role newline text END newline)*``, and neither a role
    nor a text holds ``START`` or ``END``. A piece that does not follow it has a null role.
    """
    pieces = F.slice(F.split(formatted, r"<\|im_end\|>\n", -1), F.lit(1), F.size(F.split(formatted, r"<\|im_end\|>\n", -1)) - 1)

    def turn(piece: Column) -> Column:
        line_end = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(len(START) + 1), line_end - len(START) - 1)
        stray = F.contains(piece, F.lit(END)) | (F.locate(START, piece, 2) > 0)
        return F.struct(F.when(F.startswith(piece, F.lit(START)) & (line_end > 0) & ~stray, unescape(role)).alias("role"),
                        unescape(F.substring(piece, line_end + 1, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def loss_spans(formatted: Column, trained_role: str) -> Column:
    """Where the texts of ``trained_role`` stand in a formatted conversation: an array of ``(start, length)`` in characters, from 0."""
    opening = F.concat(F.lit(START), escaped_role(F.lit(trained_role)), F.lit("\n"))
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    none = F.array().cast("array<struct<start: int, length: int>>")

    def add(seen: Column, piece: Column) -> Column:
        span = F.struct((seen["at"] + F.length(opening)).alias("start"), (F.length(piece) - F.length(opening)).alias("length"))
        return F.struct((seen["at"] + F.length(piece) + F.lit(len(END) + 1)).alias("at"),
                        F.when(F.startswith(piece, opening), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, turns, loss_spans``.

    ``turns`` is read back from ``formatted``. ``loss_spans`` is the loss mask: the
    places in ``formatted`` that hold the texts of ``trained_role``.

    Each turn is rendered as it is and parsed again. Where the parser does not
    recover exactly that turn, as with any control string in the text, the text is
    escaped, after which it always does: an escaped text holds no ``<|`` and so no
    control string. Roles are always escaped, since they end at a line break.

    Turns are in order of their number, null first; equal numbers go by their
    rendered text. Null roles and texts count as empty. A conversation becomes one
    string, so the longest one bounds the memory of a task.
    """
    source = turns.select(turns[conv_col].alias("conv_id"), turns[turn_col].alias("turn"),
                          F.coalesce(turns[role_col], F.lit("")).alias("role"),
                          F.coalesce(turns[text_col], F.lit("")).alias("text"))
    role = escaped_role(F.col("role"))
    plain = source.withColumn("plain", render_turn(role, F.col("text")))
    recovered = plain.withColumn("recovered", parse(F.col("plain")))
    same = F.col("recovered") == F.array(F.struct(F.col("role").alias("role"), F.col("text").alias("text")))
    rendered = recovered.select("conv_id", "turn", F.when(same, F.col("plain")).otherwise(
        render_turn(role, escape(F.col("text")))).alias("rendered"))
    whole = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "rendered"))).alias("parts"))
    whole = whole.select("conv_id", F.array_join("parts.rendered", "").alias("formatted"))
    return whole.select("*", parse(F.col("formatted")).alias("turns"), loss_spans(F.col("formatted"), trained_role).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns, loss text and lengths of formatted conversations, as counts and SHA-256 digests.

    The loss text is what stands under the loss mask, unescaped, with nothing between.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = lambda span: unescape(F.substring("formatted", span["start"] + 1, span["length"]))
    loss = F.array_join(F.transform("loss_spans", masked), "")
    return (formatted.select("conv_id", "formatted", "turns", loss.alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))

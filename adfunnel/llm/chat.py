"""Chat transcripts rendered for training, in a grammar that can be read back exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn is `<s>role`, a line end, the text and `</s>`. A marker inside a text gets one more backslash after
# its `<`; reading takes one away, so texts that hold escaped markers survive too.
START, END = "<s>", "</s>"
ESCAPE = (r"<(\\*/?s>)", r"<\\$1")
UNESCAPE = (r"<\\(\\*/?s>)", r"<$1")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def unescape(text: Column) -> Column:
    """A piece of formatted text as it was before it was escaped."""
    return F.regexp_replace(text, *UNESCAPE)


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        return F.struct(
            _role_in(unescape(F.substring(piece, F.lit(len(START) + 1), line - len(START) - 1))).alias("role"),
            unescape(F.substring(piece, line + 1, F.length(piece))).alias("text"),
        )

    return F.transform(pieces, turn)


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Columns (conv_id, n_turns, formatted, loss_spans, round_trip), one row per conversation.

    `turns` has conv_id, turn, role and text. Turns follow `turn` (nulls first), then role and text where it
    ties; repeated rows are repeated turns, and null roles and texts are empty. Each turn is rendered as it
    is and read back; if anything else comes out, its control strings are escaped. loss_spans are the
    (start, length) code points, from 1, of the texts to learn. round_trip tells whether the whole
    conversation, read back, equals its source.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(START), F.regexp_replace(_role_out(F.col("role")), *ESCAPE), F.lit("\n"))
    plain = F.concat(head, "text", F.lit(END))
    read_back = parse_chat(plain) == F.array(F.struct("role", "text"))
    rendered = source.withColumn("head", head).withColumn("body", F.when(read_back, F.col("text")).otherwise(F.regexp_replace("text", *ESCAPE)))
    sized = rendered.withColumn("size", F.length("head") + F.length("body") + len(END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.select(
        "conv_id",
        F.struct(
            F.sum("size").over(order).alias("end"),
            "role",
            "text",
            F.concat("head", "body", F.lit(END)).alias("rendered"),
            F.length("body").alias("length"),
        ).alias("turn"),
    )
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    learned = F.filter("turns", lambda turn: turn["role"] == loss_role)
    formatted = whole.select(
        "conv_id",
        "turns",
        F.array_join("turns.rendered", "").alias("formatted"),
        F.transform(learned, lambda turn: F.struct((turn["end"] - len(END) - turn["length"] + 1).cast("int").alias("start"), turn["length"].alias("length"))).alias("loss_spans"),
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        "formatted",
        "loss_spans",
        (parse_chat(F.col("formatted")) == F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))).alias("round_trip"),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the formatted text alone."""
    turns = F.array_join(F.transform(parse_chat(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda span: unescape(F.substring(F.col("formatted"), span["start"], span["length"]))), "")
    return chats.select(
        "conv_id",
        F.size(parse_chat(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )

r"""Chat formatting of turns made of typed content parts.

A turn is a role and a list of parts: text, images, audio and documents.  Every
part is visited in order.  Text is escaped; each other part leaves a placeholder
such as ``<|image|>`` and is recorded as an attachment, with the number of
tokens that a model will put in its place.  The n-th placeholder of a
conversation belongs to its n-th attachment.

The template writes a turn as ``<|turn|>role<|text|>content<|end|>``.  A control
string inside a text gets a backslash after its first character (one more if it
has some), so ``</s>`` becomes ``<\/s>`` and the text can be read back exactly.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What a control string looks like after its first character.
_CONTROL = r"(/?s>|/?INST\]|\|[a-z]+\|>)"
#: Tokens that stand for one unit of a part: an image tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    """Make sure that no control string stands in a text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """A list with one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(PARTS)


def _content(parts: Column) -> Column:
    """What all parts leave in the text.

    Neighbouring text parts are joined before they are escaped, so that no
    control string can come from the end of one and the start of the next.
    """
    def state(written: Column, text: Column) -> Column:
        return F.struct(written.alias("written"), text.alias("text"))

    def visit(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(part["kind"].isin(*TOKENS_PER_UNIT),
                      state(F.concat(so_far["written"], escape(so_far["text"]), placeholder), F.lit(""))).otherwise(
            state(so_far["written"], F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda end: F.concat(end["written"], escape(end["text"])))


def _attachment(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["kind"] == kind, tokens).otherwise(rate)
    tokens = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate)
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, parts).

    Columns: ``conv_id``, ``formatted``; ``loss_spans``, first byte (from 0) and
    number of bytes of each assistant text; ``attachments`` in order; and
    ``attached_tokens``, their tokens together.  Turns go by ``turn``; equal
    ones by role and text.  A null role, text or list counts as empty; a part of
    an unknown kind is text.  Repeated rows are turns of their own.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    visited = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        _content(parts).alias("content"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), _attachment).alias("attached"))
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))
    placed = visited.withColumns({"head": head, "written": F.concat(head, F.col("content"), F.lit("<|end|>"))})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attached")
    placed = placed.withColumns({
        "place": F.row_number().over(order),
        "start": F.sum(F.octet_length("written")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.octet_length("written") + F.octet_length("head")})
    span = F.when(F.col("role") == "assistant", F.struct("start", F.octet_length("content").cast("bigint").alias("length")))
    rows = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("place", "written", span.alias("span"), "attached"))).alias("turns"))
    attachments = F.flatten("turns.attached")
    return rows.select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attached_tokens"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""
    written = F.split(formatted, r"<\|turn\|>")
    written = F.slice(written, F.lit(2), F.size(written))  # nothing stands before the first turn

    def turn(text: Column) -> Column:
        halves = F.split(text, r"<\|text\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(F.regexp_replace(halves[1], r"<\|end\|>$", "")).alias("text"))

    return F.transform(written, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask."""
    content = formatted.cast("binary")
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(content, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and SHA-256 digests."""
    chats = format_chats(turns)
    chats = chats.withColumns({"turns": read_turns(F.col("formatted")),
                               "loss": F.array_join(read_loss_text(F.col("formatted"), F.col("loss_spans")), "")})
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))

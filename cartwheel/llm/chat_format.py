"""Chat logs folded into final messages and rendered as training text with a loss mask.

A log holds events: whole messages, streamed pieces, edits and regenerations. Each conversation is brought
together once, in the order of its sequence numbers; windows then find which events still count, and the
rest become one text for each turn. All steps run as Spark SQL functions on that one partitioning.

A turn is rendered as ``### role</role>\\ntext</turn>\\n``. A backslash breaks every ``</`` and ``##`` inside roles and texts, so
no text can imitate the template, and :func:`turns` reads back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, ROLE_END, TURN_END = "### ", "</role>\n", "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, safe in (("\\", "\\\\"), ("</", "<\\/"), ("##", "#\\#")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def events_of(conversations: DataFrame) -> DataFrame:
    """A table with one row for each turn as a log: every row is a message of its own, in the order of ``turn``.

    Rows without a turn come last; ties are broken by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("turn"))
    return numbered.select("conv_id", F.col("turn").alias("seq"), "turn", "role", F.lit("message").alias("kind"), "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, role, text`` of a log ``conv_id, seq, turn, role, kind, text``.

    By ``kind``: ``message`` (or null) and ``edit`` set the turn's text, ``delta`` adds to it, and ``regenerate`` empties
    it and drops all later turns logged so far. Null text is empty. The role is the last one given. Events
    with equal ``seq`` apply in the order of their text.
    """
    turn = Window.partitionBy("conv_id", "turn")
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    restarted = F.max(F.when(F.col("kind") == "regenerate", F.col("seq")))
    alive = (events.withColumn("cut", restarted.over(earlier_turns))
             .where(F.col("cut").isNull() | (F.col("seq") > F.col("cut")))
             .withColumn("role", F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(turn))
             .withColumn("reset", F.max(F.when(F.coalesce("kind", F.lit("message")) != "delta", F.col("seq"))).over(turn))
             .where(F.col("reset").isNull() | (F.col("seq") >= F.col("reset"))))
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"))))
    return (alive.groupBy("conv_id", "turn")
            .agg(F.max("role").alias("role"), pieces.alias("pieces"))
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.col("pieces.text"), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_mask`` for every conversation.

    ``loss_mask`` lists where the assistant's texts stand in ``formatted``, as ``start`` (from 0) and ``length`` in characters.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(ROLE_END))
    body = escape(F.col("text"))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(TURN_END)
    placed = (messages.withColumn("head", head).withColumn("body", body)
              .withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
              .withColumn("span", F.when(F.col("role") == TRAINED_ROLE,
                                         F.struct(F.col("at").alias("start"), F.length("body").cast("long").alias("length")))))
    rows = F.array_sort(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(TURN_END)).alias("text"), "span")))
    return (placed.groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", F.array_join("rows.text", "").alias("formatted"),
                    F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_mask")))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold a log (see :func:`fold_events`) and render each of its conversations (see :func:`render`)."""
    return render(fold_events(events))


def turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read back from rendered text."""
    parts = F.transform(F.filter(F.split(formatted, TURN_END), lambda p: p != ""), lambda p: F.split(p, ROLE_END))
    return F.transform(parts, lambda p: F.struct(unescape(F.replace(p[0], F.lit(START), F.lit(""))).alias("role"),
                                                 unescape(p[1]).alias("text")))


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, read back from rendered text."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation rendered and read back, as counts and SHA-256 digests that a loader can verify.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` covers the text under the mask.
    """
    read = F.array_join(F.transform(turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = trained_text(F.col("formatted"), F.col("loss_mask"))
    return (format_chats(events_of(conversations)).withColumn("trained", trained)
            .select("conv_id", F.size(turns(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(read, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))

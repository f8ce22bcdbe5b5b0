"""Chat transcripts from event logs: fold the events, render a template, read it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Template of a turn: START role SEPARATOR text END. ``<|`` occurs nowhere else.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: The only role whose texts are trained on.
TRAINED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of every conversation, from the log of what happened to them.

    ``events`` needs ``conv_id``, ``seq`` (order in the log), ``message_id``, ``kind``,
    ``role`` and ``text``. By ``kind``, an event

    * ``delta``: appends its text to the message (streamed output);
    * ``regenerate``: starts the message anew and withdraws the messages that were begun
      after it and before this event;
    * anything else, null included: sets the message's text (a new message or an edit).

    Returns ``conv_id`` and ``messages``: an array of ``role`` and ``text`` in the order in
    which the messages were begun (ties by role, text and id; a null ``seq`` first). Null
    roles and texts are empty. A message takes the role of its last event that names one.
    The log is shuffled once, by conversation; a conversation ends up in one row anyway.
    """
    log = events.select("conv_id", "seq", "message_id", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    steps = F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text")))
    messages = (
        log.repartition("conv_id")
        .groupBy("conv_id", "message_id")
        .agg(
            steps.alias("steps"),
            F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("restarted"),
        )
        .withColumn("begun", F.col("steps")[0]["seq"])
        .withColumn("last_set", F.expr("coalesce(array_max(transform(steps, (s, i) -> if(s.kind = 'delta', 0, i))), 0)"))
        .withColumn("text", F.expr("array_join(transform(slice(steps, last_set + 1, size(steps)), s -> s.text), '')"))
        .withColumn("roles", F.expr("filter(steps.role, r -> r is not null)"))
        .withColumn("role", F.coalesce(F.try_element_at("roles", F.lit(-1)), F.lit("")))
    )
    earlier = Window.partitionBy("conv_id").orderBy("begun").rangeBetween(Window.unboundedPreceding, -1)
    withdrawn = F.coalesce(F.max("restarted").over(earlier) > F.col("begun"), F.lit(False))
    ordered = F.sort_array(F.collect_list(F.struct("begun", "role", "text", "message_id")))
    return (
        messages.select("conv_id", "message_id", "begun", "role", "text", withdrawn.alias("withdrawn"))
        .where("not withdrawn")
        .groupBy("conv_id")
        .agg(ordered.alias("messages"))
        .select("conv_id", F.expr("transform(messages, m -> struct(m.role, m.text))").alias("messages"))
    )


def escape(text: Column) -> Column:
    r"""Take ``<|`` out of a text reversibly: a backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(conversations: DataFrame) -> DataFrame:
    """Training text and loss mask of folded conversations.

    Returns ``conv_id``, ``formatted`` and ``segments``: consecutive parts of ``formatted``,
    each with ``loss``, true for exactly the texts of the assistant.
    """

    def parts(message: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            part(F.concat(F.lit(START), escape(message["role"]), F.lit(SEPARATOR)), F.lit(False)),
            part(escape(message["text"]), message["role"] == TRAINED_ROLE),
            part(F.lit(END), F.lit(False)),
        )

    segments = F.flatten(F.transform("messages", parts))
    return conversations.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Turns and trained text of rendered conversations, from the rendered form alone.

    Returns ``conv_id``, ``turns`` (array of ``role`` and ``text``), ``loss_text`` and
    ``formatted``.
    """

    def literal(text: str) -> str:
        return "".join("\\" + c if c in "<|>" else c for c in text)

    def turn(rendered_turn: Column) -> Column:
        halves = F.split(F.substr(rendered_turn, F.lit(len(START) + 1)), literal(SEPARATOR), -1)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    marked = F.split("formatted", literal(END), -1)
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return rendered.select(
        "conv_id",
        F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn).alias("turns"),
        F.array_join(trained, "").alias("loss_text"),
        "formatted",
    )


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of finished turns and digest what the formatted text holds.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.
    Every row is a turn of its own, repeated rows too; a null ``turn`` comes first.
    """
    events = conversations.select(
        "conv_id",
        F.col("turn").alias("seq"),
        F.monotonically_increasing_id().alias("message_id"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(render(fold_events(events))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )

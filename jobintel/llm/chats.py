"""Chat logs as events, folded into final messages and rendered for training.

An event log has one row per event: ``conv_id, seq, message_id, kind, role, text``. ``kind`` is
``delta`` (text streamed onto the message), ``edit`` (replaces the message) or ``regenerate``
(discards the message; its deltas begin anew). ``seq`` orders the events of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is "<|role|>", its text, "<|end|>". Escaped texts have none of "<", ">" and "[", so no
# control string of this or another chat template can come from a text.
TURN_END = "<|end|>"
ESCAPES = (("\\", "\\e"), ("<", "\\l"), (">", "\\g"), ("[", "\\b"))
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``; the backslash itself comes last, so it cannot form new codes."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id, first_seq, role, text``, one row per message.

    A message starts over at its last edit or regeneration; what was streamed since is appended in
    order. Its role and place are those of its first event. An event delivered twice (equal in all
    columns) counts once. NULL texts and roles count as empty; a NULL conversation id is a
    conversation of its own. Messages are folded before conversations are put together, so
    the events of a long conversation spread over many tasks.
    """
    event = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.sort_array(F.collect_set(event)).alias("events"), restart.alias("restart"))
    live = F.filter("events", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    return folded.select(
        "conv_id", F.col("events")[0]["seq"].alias("first_seq"),
        F.col("events")[0]["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: F.when(e["kind"] == "regenerate", F.lit(""))
                                 .otherwise(e["text"])), "").alias("text"))


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments``, its text in order with the loss mask.

    ``segments`` is an array of ``(text, in_loss)``; the formatted conversation is their texts back
    to back. Only what the assistant wrote is in the loss, not the marks around it.
    """
    turn = F.struct("first_seq", "role", "text")
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    return turns.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>")), F.lit(False)),
        segment(escaped(t["text"]), t["role"] == TRAINED_ROLE),
        segment(F.lit(TURN_END), F.lit(False))))).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Turns read back from a formatted conversation: an array of ``(role, text)``."""
    def turn(marked: Column) -> Column:
        header = F.instr(marked, ">")
        return F.struct(
            unescaped(marked.substr(F.lit(3), header - 4)).alias("role"),
            unescaped(marked.substr(header + 1, F.length(marked))).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != ""), turn)


def chat_digests(rendered: DataFrame) -> DataFrame:
    """What a reader finds in each formatted conversation, to compare with its source.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for each turn
    read back), ``loss_chars, loss_sha256`` (all text in the loss, unescaped) and
    ``formatted_chars``.
    """
    formatted = formatted_text(F.col("segments"))
    trained = F.filter("segments", lambda s: s["in_loss"])
    read = rendered.select(
        "conv_id", read_turns(formatted).alias("turns"),
        unescaped(formatted_text(trained)).alias("loss"), F.length(formatted).alias("length"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("length").cast("long").alias("formatted_chars"))

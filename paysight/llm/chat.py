"""Conversations rebuilt from an event log and rendered for training.

The log holds one row per event: ``conv_id``, ``seq`` (order of events),
``message`` (position of the message in its conversation), ``event``, ``role``
and ``text``. Events are

* ``message``: a whole message, or the start of a streamed one;
* ``delta``: text appended to it;
* ``edit`` and ``regenerate``: the message starts anew with this text, and later
  messages that were already there are dropped, since they answered the old one.

Null texts and roles count as empty; any other event name counts as a delta.
A conversation needs one output row, so its final messages meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Control strings of common chat templates, cut after their first character.
_CONTROL_REST = r"\||/?s>|/?INST\]|/?SYS>|<SYS>"


def escape(text: Column) -> Column:
    r"""Put a backslash after the first character of every control string.

    A string that already has backslashes there gets one more, so
    :func:`unescape` restores every text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL_REST})", "$1$2$3")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the log: one row per surviving message with ``conv_id, message, role, text``.

    Texts are folded per message first, so a long streamed answer never makes
    its whole conversation meet in one place.
    """
    restarts = F.col("event").isin("message", "edit", "regenerate")
    changes = F.col("event").isin("edit", "regenerate")
    parts = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("_since"),
        F.max(F.when(restarts, F.col("seq"))).alias("_from"),
        F.max(F.when(changes, F.col("seq"))).alias("_changed"),
        F.sort_array(F.collect_list(F.struct(
            "seq", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ))).alias("_parts"),
    )
    live = F.filter("_parts", lambda p: F.coalesce(p["seq"] >= F.col("_from"), F.lit(True)))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_live", live)
        .withColumn("_cut", F.max("_changed").over(earlier))
        .filter(F.col("_cut").isNull() | (F.col("_since") > F.col("_cut")))
        .select(
            "conv_id", "message",
            F.get("_live", F.lit(0))["role"].alias("role"),
            F.array_join(F.transform("_live", lambda p: p["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``segments`` of text, each marked as trained on or not.

    The segments joined are the formatted conversation; those with ``in_loss``
    hold the assistant's texts and nothing else.
    """
    rendered = messages.select(
        "conv_id", "message", (F.col("role") == TRAINED_ROLE).alias("trained"),
        F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    turns = F.sort_array(F.collect_list(F.struct("message", "head", "body", "trained")))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    return rendered.groupBy("conv_id").agg(turns.alias("_turns")).select(
        "conv_id",
        F.flatten(F.transform("_turns", lambda t: F.array(
            segment(t["head"], F.lit(False)), segment(t["body"], t["trained"]), segment(F.lit(TURN_END), F.lit(False)),
        ))).alias("segments"),
    )


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        _unescape_role(F.regexp_extract(t, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|im_start\|>[^\n]*\n", "")).alias("text"),
    ))

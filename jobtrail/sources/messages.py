"""Job events read from raw broker messages.

A message has an ``arrival`` and a ``value``: the event as one JSON object in UTF-8. Fields
may come in any order; unknown ones are ignored, and missing ones are null. Nested objects
are kept as their JSON text. A message is read whole or not at all: one that is not exactly
one JSON object, or has a field of the wrong kind, goes to quarantine with all of its text.

Everything is a projection of each message by itself, so a stream of messages works like a
table of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail import schemas
from jobtrail.functions.expressions import STRICT_JSON
from jobtrail.sources.feeds import invalid_reason, split_valid

UNREADABLE = "unreadable_message"

MESSAGE_QUARANTINE = T.StructType([*schemas.QUARANTINE.fields, T.StructField("value", T.StringType())])

_FIELDS = [field for field in schemas.JOB_EVENT_FEED.fields if field.name != "arrival"]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object and nothing else."""
    return F.coalesce(_read_object(text, T.StructType([T.StructField("-", T.StringType())])).isNotNull(), F.lit(False))


def _read_object(text: Column, fields: T.StructType) -> Column:
    """The fields of a text that is exactly one JSON object, else null.

    The JSON reader ignores what follows a value. Text after an object could close one kind of
    bracket around it unnoticed, but not both. It can close the square one only where a ``]``
    follows a ``}``, so other texts are read once.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(fields), STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v struct<`-`: string>", STRICT_JSON)
    alone = ~text.rlike(r"\}\s*+\]") | named["v"].isNotNull()
    return _once(listed, lambda rows: F.when((F.size(rows) == 1) & alone, F.get(rows, F.lit(0))))


def _typed(arrival: Column, texts: Column) -> Column:
    """The event of a message whose fields were read as texts; null when one is of the wrong kind."""
    typed = {f.name: texts[f.name].try_cast(f.dataType) for f in _FIELDS}
    whole = texts.isNotNull()
    for f in _FIELDS:
        if not isinstance(f.dataType, T.StringType):
            whole = whole & (texts[f.name].isNull() | typed[f.name].isNotNull())
    return F.when(whole, F.struct(arrival.alias("arrival"), *[value.alias(name) for name, value in typed.items()]))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds ``event``, with the feed's columns, to each message; null when it cannot be read.

    The event is exploded from an array of one, because filters on a plain column are moved
    below it and would read the JSON again for every field that they test.
    """
    value = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))
    # All fields are read as text first, so that none is silently lost for being of another type.
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in _FIELDS])
    events = F.transform(F.array(_read_object(value, texts)), lambda read: _typed(F.col("arrival"), read))
    return messages.select("*", F.explode(events).alias("event"))


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid job events of ``messages``, and the quarantine: unreadable messages and invalid events."""
    return split_parsed(parse_messages(messages))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_messages`` for messages that ``parse_messages`` has read, for example stored ones."""
    event = F.col("event")
    valid, _ = split_valid(parsed.where(event.isNotNull()).select("event.*"))
    reason = F.when(event.isNull(), F.lit(UNREADABLE)).otherwise(invalid_reason(event["execution_run_id"], event["seq"]))
    quarantined = parsed.where(reason.isNotNull()).select(
        "arrival", event["execution_run_id"].alias("execution_run_id"), event["seq"].alias("seq"), reason.alias("reason"),
        F.when(event.isNull(), F.col("value").cast("string")).alias("value"))
    return valid, quarantined

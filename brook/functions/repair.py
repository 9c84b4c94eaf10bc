"""Reading event payloads whose producers spell them differently.

Forgiven are: the case of a key, an array around the object, ``T`` for the
space in the event time, ``Z`` after it, and unpadded time fields. Nothing
else is repaired, and nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brook.functions.events import EVENT_SCHEMA, EVENT_TIME_TEXT, NUMBER_FIELD, SERIAL_TEXT, STRICT_JSON, parse_event_time

SPELLED_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?Z?\z"
# A time field of one digit; those of the fraction follow a point.
ONE_DIGIT = r"(?<![0-9.])([0-9])(?![0-9])"


def plain_event_time(text: Column) -> Column:
    """Event-time text in its proper spelling, or null if more than the spelling is wrong."""
    padded = F.regexp_replace(text, ONE_DIGIT, "0$1")
    return F.when(text.rlike(SPELLED_TIME), F.translate(padded, "TZ", " "))


def _field(entries: Column, name: str) -> Column:
    """The value under ``name``, or under its only other spelling: ``text`` (null unless a string) and ``exact``."""
    exact = F.filter(entries, lambda e: e["key"] == name)
    other = F.filter(entries, lambda e: F.lower(e["key"]) == name.lower())
    found = F.when(F.size(exact) > 0, F.element_at(exact, -1)).when(F.size(other) == 1, F.get(other, F.lit(0)))
    text = F.when(F.schema_of_variant(found["value"]) == "STRING", F.try_variant_get(found["value"], "$", "string"))
    return F.struct(text.alias("text"), (F.size(exact) > 0).alias("exact"))


def lenient_fields(text: Column) -> Column:
    """``event_name``, ``event_time``, ``event_value`` and ``repaired`` of a payload, or null if it is no event even so."""
    # Quoted numbers keep their text, and are strings like the rest.
    quoted = F.regexp_replace(text, F.lit("(?i)" + NUMBER_FIELD), F.lit('$1"$2"'))
    in_array = F.ltrim(text).startswith("[")
    wrapped = F.when(in_array, F.concat(F.lit("["), quoted, F.lit("]"))).otherwise(F.concat(F.lit("[["), quoted, F.lit("]]")))
    objects = F.from_json(wrapped, "array<array<map<string,variant>>>", STRICT_JSON)
    only = F.when((F.size(objects) == 1) & (F.size(objects[0]) == 1), F.map_entries(F.get(F.get(objects, F.lit(0)), F.lit(0))))

    def read(entries: Column) -> Column:
        name, time, value = (_field(entries, f) for f in EVENT_SCHEMA.fieldNames())
        exact = name["exact"] & time["exact"] & value["exact"] & time["text"].rlike(EVENT_TIME_TEXT)
        return F.struct(
            name["text"].alias("event_name"),
            parse_event_time(plain_event_time(time["text"])).alias("event_time"),
            F.when(value["text"].rlike(SERIAL_TEXT), value["text"]).alias("event_value"),
            (in_array | ~exact).alias("repaired"),
        )

    # The lambda has the parsed object computed once.
    return F.transform(F.array(only), read)[0]

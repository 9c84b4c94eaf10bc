"""Column expressions for JSON events on the wire.

A producer sends each event as a JSON object with three string fields,
``EventName``, ``EventTime`` (producer wall clock, no zone) and ``Value``
(a serial number per event name). These helpers decode, validate and encode
that payload with Spark's native JSON and date functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.text import utf8_text

# Wire schema of an event payload; keys are matched case-sensitively.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("EventName", T.StringType()),
        T.StructField("EventTime", T.StringType()),
        T.StructField("Value", T.StringType()),
    ]
)

# A wire field with a number. Quoted before parsing, it keeps its text: 1.50 does not become 1.5.
NUMBER_FIELD = (
    r'("(?:EventName|EventTime|Value)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)
# An event as ``encode_payload`` writes it, blanks between fields allowed. Without escapes, its fields lie between its quotes.
_PLAIN_TEXT = r'"[^"\\\x00-\x1F]*+"'
PLAIN_EVENT = rf'^\{{"EventName": ?{_PLAIN_TEXT}, ?"EventTime": ?{_PLAIN_TEXT}, ?"Value": ?{_PLAIN_TEXT}\}}\z'
# JSON as the standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted event-time text: date, time and an optional 1-6 digit fraction.
EVENT_TIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?\\z"
# A serial is plain ASCII digits.
SERIAL_TEXT = "^[0-9]+\\z"

# Validation outcomes, in the order they are tested.
STATUSES = ("null_payload", "bad_utf8", "not_object", "no_name", "no_time", "bad_time", "bad_value", "ok")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(text: Column | str) -> Column:
    """Parse payload text permissively into the wire struct.

    Malformed JSON, non-objects and empty text give null fields; a number or
    nested value in a field gives its JSON text; extra keys are ignored. An
    event in the form of ``PLAIN_EVENT`` is cut at its quotes, faster than JSON
    is parsed, with the same values. Give a column, since an expression is
    computed anew for every field.
    """
    t = _col(text)
    fields = enumerate(EVENT_SCHEMA.fieldNames(), 1)
    cut = F.struct(*[F.substring_index(F.substring_index(t, '"', 4 * i), '"', -1).alias(f) for i, f in fields])
    return F.when(t.rlike(PLAIN_EVENT), cut).otherwise(_parse_json(t))


def _parse_json(text: Column) -> Column:
    """Any payload text as the wire struct, by a JSON parser."""
    # As the only element of an array, an object with any text after it is malformed too.
    quoted = F.regexp_replace(text, F.lit(NUMBER_FIELD), F.lit('$1"$2"'))
    only = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(EVENT_SCHEMA), STRICT_JSON)
    nothing = F.struct(*[F.lit(None).cast("string").alias(f) for f in EVENT_SCHEMA.fieldNames()])
    return F.transform(F.array(only), lambda a: F.coalesce(F.when(F.size(a) == 1, F.get(a, F.lit(0))), nothing))[0]


def payload_fields(text: Column | str) -> Column:
    """The three wire fields of payload text as one generator call (parsed once per row).

    Gives the same values as ``parse_payload``. Select it with three aliases.
    """
    return F.inline(F.array(parse_payload(text)))


def parse_event_time(text: Column | str) -> Column:
    """Event-time text as a UTC timestamp, or null when it is not well formed.

    The session time zone plays no part. Whole seconds, 1-6 fraction digits
    and only zero-padded fields are accepted; impossible dates give null.
    """
    t = _col(text)
    # A cast reads this form several times faster than a date pattern; the Z pins the zone to UTC.
    return F.when(t.rlike(EVENT_TIME_TEXT), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def lag_us(record_time: Column | str, event_time: Column | str) -> Column:
    """Record time minus event time in microseconds, signed; null if either is null."""
    return F.unix_micros(_col(record_time)) - F.unix_micros(_col(event_time))


def serial(value_text: Column | str) -> Column:
    """Value text as a serial number; null unless it is all ASCII digits."""
    v = _col(value_text)
    return F.when(v.rlike(SERIAL_TEXT), v.try_cast("bigint"))


def is_valid_event(name: Column | str, time: Column | str, value_text: Column | str) -> Column:
    """A usable event: a name, a parsed time and a digit-only value."""
    return (
        _col(name).isNotNull()
        & _col(time).isNotNull()
        & F.coalesce(_col(value_text).rlike(SERIAL_TEXT), F.lit(False))
    )


def validation_status(
    raw_value: Column | str,
    name: Column | str,
    time_text: Column | str,
    value_text: Column | str,
    time: Column | str,
) -> Column:
    """First defect of a raw payload, or ``ok``; see ``STATUSES`` for the order.

    Takes the raw bytes and the fields already extracted from them. The
    payload is parsed again, to tell an object from other JSON, only when
    no field was found.
    """
    raw = _col(raw_value)
    name, time_text, value_text, time = (_col(c) for c in (name, time_text, value_text, time))
    no_fields = name.isNull() & time_text.isNull() & value_text.isNull()
    return (
        F.when(raw.isNull() | (F.octet_length(raw) == 0), "null_payload")
        .when(~F.is_valid_utf8(raw.cast("string")), "bad_utf8")
        .when(no_fields & F.json_object_keys(utf8_text(raw)).isNull(), "not_object")
        .when(name.isNull(), "no_name")
        .when(time_text.isNull(), "no_time")
        .when(time.isNull(), "bad_time")
        .when(~F.coalesce(value_text.rlike(SERIAL_TEXT), F.lit(False)), "bad_value")
        .otherwise("ok")
    )


def _clock_text(time: Column) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss`` with six fraction digits.

    Formatting functions take a zone-less time through the session's zone,
    which moves times that its clocks skip; the text of the value does not.
    """
    text = time.cast("timestamp_ntz").cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def encode_payload(name: Column | str, time: Column | str, value: Column | str) -> Column:
    """Wire JSON for one event; a null field's key is left out.

    ``time`` may be a timestamp or timestamp_ntz; it is written with six
    fraction digits. ``value`` is written as decimal text.
    """
    return F.to_json(
        F.struct(
            _col(name).cast("string").alias("EventName"),
            _clock_text(_col(time)).alias("EventTime"),
            _col(value).cast("string").alias("Value"),
        )
    )

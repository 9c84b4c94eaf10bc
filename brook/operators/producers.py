"""What the events of each producer (``source``) tell: clock errors, times of operation and early signs.

One producer may send a large part of all events. No operator here brings all
events of a producer together; each works on stretches of time or of ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.operators.joins import bounded_broadcast
from brook.operators.ordering import global_rank, running_max
from brook.workspace import materialize

# Names that switch a piece of equipment on, with those that switch it off.
ON_OFF = {
    "door_open": "door_close",
    "motor_start": "motor_stop",
    "valve_open": "valve_close",
    "belt_jam": "belt_clear",
    "light_on": "light_off",
    "alarm_set": "alarm_clear",
    "power_dip": "power_restore",
    "fan_on": "fan_off",
    "pump_start": "pump_stop",
}
MINUTE_US = 60_000_000
# Consecutive records of which a task takes the running median.
STRETCH_ROWS = 100_000
# Names of events, up to this many, are broadcast with their totals.
MAX_BROADCAST_NAMES = 100_000


def with_clock_errors(events: DataFrame, around: int = 50, stretch: int = STRETCH_ROWS) -> DataFrame:
    """Add ``clock_error_s`` and ``corrected_time`` to events with ``source, topic, partition, offset, record_time, event_time``.

    A clock's error at an event is the median of event time less record time over
    it and the ``around`` events before and after it in order of arrival, in whole
    minutes: delivery takes less, and late events are too few to move a median.

    All events are ranked by source and arrival, and cut into stretches of ranks.
    Each stretch also gets the events just outside it, so it is worked on alone.
    """
    order = [F.col(c) for c in ("source", "record_time", "topic", "partition", "offset")]
    ranked = global_rank(events, order, "_at")
    own = F.floor(F.col("_at") / stretch)
    reached = F.array_distinct(F.array(own, F.floor((F.col("_at") - around) / stretch), F.floor((F.col("_at") + around) / stretch)))
    placed = ranked.withColumns({"_own": own, "_stretch": F.explode(reached)})
    near = Window.partitionBy("_stretch", "source").orderBy("_at").rowsBetween(-around, around)
    errors = F.array_sort(F.collect_list(F.unix_micros("event_time") - F.unix_micros("record_time")).over(near))
    judged = placed.withColumn("_errors", errors).where("_own = _stretch")
    median = F.element_at("_errors", F.floor((F.size("_errors") + 1) / 2).cast("int"))
    minutes = F.floor((median + MINUTE_US // 2) / MINUTE_US)
    return judged.withColumn("clock_error_s", (minutes * 60).cast("long")).withColumn(
        "corrected_time", F.timestamp_micros(F.unix_micros("event_time") - F.col("clock_error_s") * 1_000_000)
    ).drop("_at", "_own", "_stretch", "_errors")


def on_times(events: DataFrame, on_off: dict[str, str] | None = None) -> DataFrame:
    """Intervals in which equipment was on: ``source, on_event, started_at, ended_at, duration_us``.

    An on event opens an interval unless one is open, the next off event closes
    it; at equal times off comes first. Only the order of event times counts, so
    late and re-sent events give the same intervals. The last two columns are null
    while equipment is still on.
    """
    names = on_off or ON_OFF
    pair = F.create_map(*[F.lit(n) for on, off in names.items() for n in (on, on, off, on)])[F.col("event_name")]
    switches = events.where(F.col("event_name").isin([*names, *names.values()]) & F.col("event_time").isNotNull()).select(
        "source", pair.alias("on_event"), F.unix_micros("event_time").alias("t"), (F.col("event_name") == pair).cast("int").alias("on")
    ).distinct()
    keys = ["source", "on_event"]
    before = running_max(switches, keys, "t", F.struct("t", "on"), "before", inclusive=False, tie_order=[F.col("on")])
    # Of equal switches in a row only the first changes anything.
    changes = materialize(before.where(F.col("on") != F.coalesce("before.on", F.lit(0))).select(*keys, "t", "on"))
    # Seen from the end, the off event before an on event is the one that closes it.
    back = changes.withColumn("back", -F.col("t"))
    closed = running_max(back, keys, "back", F.when(F.col("on") == 0, F.col("back")), "end", inclusive=False, tie_order=[F.desc("on")])
    return closed.where("on = 1").select(
        *keys, F.timestamp_micros("t").alias("started_at"), F.timestamp_micros(-F.col("end")).alias("ended_at"), (-F.col("end") - F.col("t")).alias("duration_us")
    )


def precursors(events: DataFrame, within_us: int = 10_000_000, stretch_us: int = 600_000_000) -> DataFrame:
    """Which event names come up to ``within_us`` before which others at the same source.

    Columns: ``earlier_name, event_name, n`` (events so named that the earlier name
    precedes), ``share`` (of all so named) and ``lift`` (that share over the one
    among all events). Events equal in source, name and time count once.

    Time is cut into stretches, each with the end of the one before it, so a busy
    source is spread over many tasks. An event meets each earlier name once, not
    each earlier event.
    """
    once = events.where(F.col("event_name").isNotNull() & F.col("event_time").isNotNull()).select(
        "source", "event_name", F.unix_micros("event_time").alias("t")).distinct()
    own = F.floor(F.col("t") / stretch_us)
    reached = F.explode(F.array_distinct(F.array(own, F.floor((F.col("t") + within_us) / stretch_us))))
    placed = once.select("*", own.alias("own"), reached.alias("stretch"))
    recent = Window.partitionBy("source", "stretch").orderBy("t").rangeBetween(-within_us, -1)
    met = materialize(placed.withColumn("earlier", F.collect_set("event_name").over(recent)).where("own = stretch").groupBy("event_name", "earlier").agg(F.count(F.lit(1)).alias("n")))
    pairs = met.select(F.explode("earlier").alias("earlier_name"), "event_name", "n").groupBy("earlier_name", "event_name").agg(F.sum("n").alias("n"))
    events_of = met.groupBy("event_name").agg(F.sum("n").alias("events"))
    preceded = pairs.groupBy("earlier_name").agg(F.sum("n").alias("preceded"))
    everything = met.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    joined = pairs.join(bounded_broadcast(events_of, MAX_BROADCAST_NAMES), "event_name").join(bounded_broadcast(preceded, MAX_BROADCAST_NAMES), "earlier_name")
    share = F.col("n") / F.col("events")
    return joined.select("earlier_name", "event_name", "n", share.alias("share"), (share / (F.col("preceded") / F.lit(everything))).alias("lift"))

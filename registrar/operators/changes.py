"""The enrolment change feed: valid changes, section state, sessions and lateness.

A change is valid when its op is 'add', 'change' or 'drop'. A change may be
delivered more than once as identical rows sharing an update_id. The state of
a section (term_id, class_nbr) is its latest change by event time, ties
broken by the greater update_id, whatever the arrival order.

State is found with ``max_by`` over an (event_time, update_id) ordering key,
an aggregate that merges partial results from every task before the shuffle,
so a section with a huge number of changes is never gathered in one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPS = ("add", "change", "drop")
SECTION = ("term_id", "class_nbr")
SESSION_GAP_MINUTES = 30
LATENESS = datetime.timedelta(hours=1)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(ts: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})")


def valid_changes(updates: DataFrame) -> DataFrame:
    """Changes whose op is one of add, change, drop."""
    return updates.where(F.col("op").isin(*OPS))


def section_state(changes: DataFrame, with_count: bool = True) -> DataFrame:
    """(term_id, class_nbr, enrolled, dropped, last_event_time[, n_updates]) per section."""
    order = F.struct("event_time", "update_id")
    latest = F.max_by(F.struct("enrolled", "op", "event_time"), order)
    aggs = [latest.alias("s")]
    if with_count:
        aggs.append(F.count_distinct("update_id").alias("n_updates"))
    cols = [
        *SECTION,
        F.when(F.col("s.op") != "drop", F.col("s.enrolled")).alias("enrolled"),
        (F.col("s.op") == "drop").alias("dropped"),
        F.col("s.event_time").alias("last_event_time"),
    ]
    if with_count:
        cols.append("n_updates")
    return changes.groupBy(*SECTION).agg(*aggs).select(*cols)


def state_as_of(updates: DataFrame, as_of: datetime.datetime | str) -> DataFrame:
    """Section state from valid changes with event_time at most ``as_of``."""
    moment = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else F.lit(as_of)
    return section_state(
        valid_changes(updates).where(F.col("event_time") <= moment), with_count=False
    )


def apply_state(sections: DataFrame, state: DataFrame) -> DataFrame:
    """The class schedule with section state merged in by (term_id, class_nbr).

    Rows of dropped sections are removed; rows of other sections with state
    take its enrolment as plain decimal text (null stays null); every other
    row, null term_id included, is unchanged.
    """
    s = state.select(
        *SECTION,
        F.lit(True).alias("_has_state"),
        F.col("dropped").alias("_dropped"),
        F.col("enrolled").cast("string").alias("_enrolled"),
    )
    columns = sections.columns
    return (
        sections.join(s, list(SECTION), "left")
        .where(~F.coalesce(F.col("_dropped"), F.lit(False)))
        .withColumn(
            "enrolled",
            F.when(F.col("_has_state"), F.col("_enrolled")).otherwise(F.col("enrolled")),
        )
        .select(*columns)
    )


def late_changes(updates: DataFrame, lateness: datetime.timedelta = LATENESS) -> DataFrame:
    """Per term_id: distinct changes, those arriving later than ``lateness`` after
    their event, and the largest arrival delay in microseconds."""
    delay = F.expr("timestampdiff(MICROSECOND, event_time, received_at)")
    limit = int(lateness.total_seconds() * 1_000_000)
    per_change = (
        updates.select("term_id", "update_id", delay.alias("delay"))
        .groupBy("term_id", "update_id")
        .agg(F.max("delay").alias("delay"))
    )
    return per_change.groupBy("term_id").agg(
        F.count("*").alias("n_updates"),
        F.count_if(F.col("delay") > limit).alias("n_late"),
        F.max("delay").alias("max_delay_micros"),
    )


def hourly_counts(changes: DataFrame) -> DataFrame:
    """(window_start, op, n_updates): distinct changes per event-time hour and op."""
    return (
        changes.where(F.col("op").isNotNull())
        .groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "op")
        .agg(F.count_distinct("update_id").alias("n_updates"))
    )


def bucket_summaries(changes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                     distinct: bool = True) -> DataFrame:
    """Per section and ``gap_minutes``-long bucket of event time: first and last
    event_time and the number of changes (distinct update_ids when ``distinct``)."""
    gap = gap_minutes * 60 * 1_000_000
    n = F.count_distinct("update_id") if distinct else F.count("*")
    return (
        changes.withColumn("bucket", F.floor(micros("event_time") / gap))
        .groupBy(*SECTION, "bucket")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            n.alias("n"),
        )
    )


def sessions_from_buckets(buckets: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions from bucket summaries: a session breaks between consecutive
    non-empty buckets when the next one's first change comes more than the
    gap after the previous one's last."""
    gap = gap_minutes * 60 * 1_000_000
    w = Window.partitionBy(*SECTION).orderBy("bucket")
    starts = F.when(
        F.col("prev_last").isNull()
        | (F.expr("timestampdiff(MICROSECOND, prev_last, first)") > gap),
        1,
    ).otherwise(0)
    sessions = (
        buckets.withColumn("prev_last", F.lag("last").over(w))
        .withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return sessions.groupBy(*SECTION, "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").cast("bigint").alias("n_updates"),
    ).drop("session")


def activity_sessions(changes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of a section's changes with at most ``gap_minutes`` between neighbours.

    Redelivered copies share their update_id and event time, so counting
    distinct update_ids per bucket removes them. Changes are first reduced to
    (section, bucket) summaries, where a bucket is a ``gap_minutes``-long
    slice of event time. Two changes in one bucket are never more than the
    gap apart, so a session can only break between consecutive non-empty
    buckets. The window then runs over bucket summaries, whose number per
    section is bounded by the time span, not by the number of changes.
    """
    valid = changes.where(F.col("op").isNotNull())
    return sessions_from_buckets(bucket_summaries(valid, gap_minutes), gap_minutes)


def known_caps(caps: DataFrame) -> DataFrame:
    """(term_id, class_nbr, enrol_cap) for the sections with a cap, repeated rows dropped."""
    return caps.where(F.col("enrol_cap").isNotNull()).select(*SECTION, "enrol_cap").distinct()


def cap_pressure(changes: DataFrame, caps: DataFrame) -> DataFrame:
    """Sections whose enrolment reached their cap, how often, since when, and whether it still does.

    Counted are adds and changes with a known enrolment. The latest valid change of any kind
    tells whether a section is still full. History and latest state come from one aggregation
    whose parts merge, so redelivered and late changes take their place in any order.
    """
    counted = F.col("op").isin("add", "change") & F.col("enrolled").isNotNull()
    hit = counted & (F.col("enrolled") >= F.col("enrol_cap"))
    latest = F.max_by(hit, F.struct("event_time", "update_id"))
    pressure = valid_changes(changes).join(known_caps(caps), list(SECTION)).groupBy(*SECTION, "enrol_cap").agg(
        F.count_distinct(F.when(counted, F.col("update_id"))).alias("n_updates"),
        F.count_distinct(F.when(hit, F.col("update_id"))).alias("n_hits"),
        F.max(F.when(counted, F.col("enrolled"))).alias("peak_enrolled"),
        F.min(F.when(hit, F.col("event_time"))).alias("first_hit_at"),
        latest.alias("still_full"),
    )
    return pressure.where("n_hits > 0")


def publication_lag(changes: DataFrame, sections: DataFrame) -> DataFrame:
    """(update_id, term_id, class_nbr, event_time, published_at, lag_seconds) per valid change.

    ``published_at`` is the first extract of the section's schedule rows taken when the change
    had been received, or later; null if none was. Changes and extracts of a section lie in
    one order by time, and each change looks ahead to the next extract.
    """
    none = F.lit(None)
    extracts = sections.where(F.col("term_id").isNotNull()).select(*SECTION, F.col("extracted_at").alias("moment")).distinct()
    extracts = extracts.select(*SECTION, "moment", F.col("moment").alias("extract"), none.cast("long").alias("update_id"), none.cast("timestamp_ntz").alias("event_time"))
    arrived = valid_changes(changes).groupBy(*SECTION, "update_id").agg(F.min("received_at").alias("moment"), F.min("event_time").alias("event_time"))
    both = extracts.unionByName(arrived.withColumn("extract", none.cast("timestamp_ntz")))
    # Extracts of the same moment come after the changes that they show.
    ahead = Window.partitionBy(*SECTION).orderBy(F.desc("moment"), F.asc_nulls_last("extract")).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("published_at", F.last("extract", ignorenulls=True).over(ahead)).where("update_id IS NOT NULL")
    lag = F.expr("timestampdiff(SECOND, event_time, published_at)")
    return seen.select("update_id", *SECTION, "event_time", "published_at", lag.alias("lag_seconds"))


def seat_openings(changes: DataFrame, caps: DataFrame, span_minutes: int = 60) -> DataFrame:
    """(update_id, term_id, class_nbr, opened_at, free_seats, full_since): every change that
    gave a full section free seats again, from changes without redelivered copies.

    Counted are drops, and adds and changes with a known enrolment. A section is full after an
    add or change that reaches its cap; a drop ends that without opening seats. Changes are
    compared within spans of event time, and a summary per span tells the next one since when
    the section had been full, so a busy section's changes are never gathered in one task.
    """
    known = F.col("enrolled").isNotNull() & F.col("op").isin("add", "change")
    counted = changes.where(known | (F.col("op") == "drop")).join(known_caps(caps), list(SECTION)).select(
        "update_id", *SECTION, "event_time", (F.col("op") == "drop").alias("dropped"),
        (F.col("enrol_cap").cast("long") - F.col("enrolled")).alias("free_seats"),
        F.floor(micros("event_time") / (span_minutes * 60 * 1_000_000)).alias("span"),
    ).withColumn("full", ~F.col("dropped") & (F.col("free_seats") <= 0))

    within = Window.partitionBy(*SECTION, "span").orderBy("event_time", "update_id")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("was_full", F.lag("full").over(within))
    placed = placed.withColumn("began", F.when(F.col("full") & ~F.coalesce("was_full", F.lit(False)), F.col("event_time")))
    placed = placed.withColumns({
        "since": F.last("began", ignorenulls=True).over(before),
        "unbroken": F.coalesce(F.min("full").over(before), F.lit(True)),
    })

    in_order = Window.partitionBy(*SECTION).orderBy("span")
    spans = placed.groupBy(*SECTION, "span").agg(
        F.bool_and("full").alias("all_full"),
        F.max_by("full", F.struct("event_time", "update_id")).alias("ends_full"),
        F.max("began").alias("began"),
    ).select(
        *SECTION, "span", F.when(F.col("ends_full"), F.col("began")).alias("began"),
        # A span of full changes alone goes on with the run before it.
        F.sum((~F.col("all_full")).cast("int")).over(in_order).alias("run"),
    )
    lasting = F.min("began").over(Window.partitionBy(*SECTION, "run").orderBy("span"))
    spans = spans.withColumn("lasting", lasting).select(*SECTION, "span", F.lag("lasting").over(in_order).alias("carried"))

    opens = ~F.col("dropped") & (F.col("free_seats") > 0) & F.coalesce("was_full", F.col("carried").isNotNull())
    since = F.when(F.col("unbroken"), F.coalesce("carried", "since")).otherwise(F.col("since"))
    return placed.where("NOT full").join(spans, [*SECTION, "span"]).where(opens).select(
        "update_id", *SECTION, F.col("event_time").alias("opened_at"), "free_seats", since.alias("full_since"))

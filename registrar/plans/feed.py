"""Change-feed jobs: deduplicated feed, section state, merges into the schedule,
lateness, hourly counts, activity sessions and the incremental schedule load.

Jobs that must follow the feed as it grows run as Structured Streaming
queries (see ``registrar.streaming.feed``); the others are batch queries over
the stored feed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import changes, class_size
from registrar.operators.sections import offering_rows
from registrar.plans import sql
from registrar.plans.common import class_schedule, enrolment_updates
from registrar.session import shared_root
from registrar.sources.versioned import write_version
from registrar.streaming import feed as streams

# Default moment for the as-of state: mid-January 2016, during Spring 2016 registration.
CENSUS = datetime.datetime(2016, 1, 15)
LIVE_FIRST_TERM_ID = 2159


def dedupe_enrolment_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed read as a stream, with redelivered changes removed."""
    return streams.deduplicated_feed(spark, tables_dir)


DEDUPE_ENROLMENT_UPDATES_SQL = "SELECT DISTINCT * FROM enrolment_updates"


def current_section_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current enrolment state of every section, upserted from the streamed feed."""
    return streams.section_state(spark, tables_dir)


_VALID = "(SELECT DISTINCT * FROM enrolment_updates WHERE op IN ('add', 'change', 'drop'))"


def _state_sql(valid: str, with_count: bool = True) -> str:
    count = ", n AS n_updates" if with_count else ""
    return f"""
SELECT term_id, class_nbr, CASE WHEN op <> 'drop' THEN enrolled END AS enrolled, op = 'drop' AS dropped,
       event_time AS last_event_time{count}
FROM (SELECT *, row_number() OVER (PARTITION BY term_id, class_nbr ORDER BY event_time DESC, update_id DESC) AS rn,
             count(*) OVER (PARTITION BY term_id, class_nbr)::BIGINT AS n
      FROM {valid} AS v) AS r
WHERE rn = 1"""


CURRENT_SECTION_ENROLMENT_SQL = _state_sql(_VALID)


def section_enrolment_as_of(
    spark: SparkSession, tables_dir: str, as_of: datetime.datetime = CENSUS
) -> DataFrame:
    """Each section's enrolment state as of ``as_of`` (event time), from the feed."""
    return changes.state_as_of(enrolment_updates(spark, tables_dir), as_of)


SECTION_ENROLMENT_AS_OF_SQL = _state_sql(
    f"(SELECT * FROM {_VALID} AS v WHERE event_time <= TIMESTAMP '{CENSUS.isoformat(sep=' ')}')",
    with_count=False,
)


def _applied(spark: SparkSession, tables_dir: str, first_term_id: int | None = None) -> DataFrame:
    state = streams.section_state(spark, tables_dir)
    sections = class_schedule(spark, tables_dir)
    if first_term_id is not None:
        sections = sections.where(F.col("term_id") >= first_term_id)
        state = state.where(F.col("term_id") >= first_term_id)
    return changes.apply_state(sections, state)


def apply_updates_to_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class schedule with current section enrolments merged in and dropped
    sections removed, written as a new version of the merged schedule table."""
    merged = _applied(spark, tables_dir)
    version = write_version(merged, f"{shared_root(spark)}/tables/applied_class_schedule")
    return spark.read.schema(merged.schema).parquet(version)


APPLY_UPDATES_TO_SCHEDULE_SQL = f"""
WITH s AS ({CURRENT_SECTION_ENROLMENT_SQL})
SELECT c.* REPLACE (CASE WHEN s.class_nbr IS NOT NULL THEN CAST(s.enrolled AS VARCHAR) ELSE c.enrolled END
                    AS enrolled)
FROM class_schedule AS c LEFT JOIN s ON c.term_id = s.term_id AND c.class_nbr = s.class_nbr
WHERE NOT coalesce(s.dropped, false)"""


def live_large_course_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The large-course report for terms from 2159 on, recomputed on the schedule after
    the change feed is applied; each run first brings the section state up to date."""
    rows = offering_rows(_applied(spark, tables_dir, LIVE_FIRST_TERM_ID))
    return class_size.large_course_report(class_size.section_counts(rows))


LIVE_LARGE_COURSE_REPORT_SQL = f"""
WITH a AS ({APPLY_UPDATES_TO_SCHEDULE_SQL}),
c AS (SELECT {sql.trimmed('term')} AS term, {sql.trimmed('course')} AS course,
             count(*) FILTER (WHERE {sql.integer('enrolled')} >= 30) AS n_large
      FROM a WHERE term_id >= {LIVE_FIRST_TERM_ID} AND {sql.trimmed('term')} IS NOT NULL
        AND {sql.trimmed('course')} IS NOT NULL GROUP BY ALL)
SELECT term, count(*)::BIGINT AS n_courses, count(*) FILTER (WHERE n_large > 0)::BIGINT AS n_large_courses
FROM c GROUP BY term"""


def hourly_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per event-time hour and op, from the feed read as a stream."""
    return streams.hourly_counts(spark, tables_dir)


HOURLY_UPDATE_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, op, count(DISTINCT update_id)::BIGINT AS n_updates
FROM enrolment_updates WHERE op IS NOT NULL GROUP BY ALL"""


def late_updates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: changes, changes arriving more than an hour late, and the worst delay."""
    return changes.late_changes(enrolment_updates(spark, tables_dir))


LATE_UPDATES_REPORT_SQL = """
SELECT term_id, count(*)::BIGINT AS n_updates,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000)::BIGINT AS n_late,
       max(epoch_us(received_at) - epoch_us(event_time))::BIGINT AS max_delay_micros
FROM (SELECT DISTINCT update_id, term_id, event_time, received_at FROM enrolment_updates) AS u
GROUP BY term_id"""


def section_enrolment_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of registration activity per section, from the feed read as a stream."""
    return changes.sessions_from_buckets(streams.session_buckets(spark, tables_dir))


SECTION_ENROLMENT_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT update_id, term_id, class_nbr, event_time FROM enrolment_updates
           WHERE op IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY term_id, class_nbr ORDER BY event_time, update_id)),
h AS (SELECT *, sum(s) OVER (PARTITION BY term_id, class_nbr ORDER BY event_time, update_id
                            ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT term_id, class_nbr, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS n_updates
FROM h GROUP BY term_id, class_nbr, sid"""


def incremental_schedule_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class schedule extracts loaded as a stream into a deduplicated schedule table."""
    return streams.incremental_schedule(spark, tables_dir)


INCREMENTAL_SCHEDULE_LOAD_SQL = "SELECT DISTINCT * FROM class_schedule"

"""Data-quality jobs over the class schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import quality
from registrar.plans import sql
from registrar.plans.common import class_schedule
from registrar.session import shared_root
from registrar.sources.versioned import write_version


def clean_class_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, trimmed copy of the class schedule, every row kept, written as a table
    partitioned by term_id (null term_id in its own partition). Each run publishes a
    new version, replacing the table for readers in one step."""
    clean = quality.clean_schedule(class_schedule(spark, tables_dir))
    # Rebalance on the partition column: few files per term, and adaptive
    # execution splits a term that holds many rows over several tasks.
    version = write_version(
        clean.hint("rebalance", "term_id"),
        f"{shared_root(spark)}/tables/clean_class_schedule",
        lambda writer, path: writer.partitionBy("term_id").parquet(path),
    )
    return spark.read.schema(clean.schema).parquet(version).select(*clean.columns)


CLEAN_CLASS_SCHEDULE_SQL = f"""
SELECT term_id, {sql.trimmed('term')} AS term, {sql.trimmed('room')} AS room, {sql.trimmed('days')} AS days,
       {sql.trimmed('time_slot')} AS time_slot, {sql.trimmed('section_no')} AS section_no,
       {sql.trimmed('course')} AS course, {sql.integer('enrolled')} AS enrolled, class_nbr, extracted_at
FROM class_schedule"""


def quarantine_bad_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose enrolment is missing, unparsable or negative, written to their own table."""
    bad = quality.bad_enrolment(class_schedule(spark, tables_dir))
    version = write_version(bad, f"{shared_root(spark)}/tables/quarantine_bad_enrolment")
    return spark.read.parquet(version)


QUARANTINE_BAD_ENROLMENT_SQL = f"""
SELECT * FROM (
  SELECT term_id, term, course, class_nbr, enrolled,
         CASE WHEN enrolled IS NULL OR trim(enrolled) = '' THEN 'missing'
              WHEN {sql.integer('enrolled')} IS NULL THEN 'unparsable'
              WHEN {sql.integer('enrolled')} < 0 THEN 'negative' END AS reason
  FROM class_schedule) AS q
WHERE reason IS NOT NULL"""


def duplicate_schedule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row values occurring more than once, with their number of copies."""
    return quality.duplicate_rows(class_schedule(spark, tables_dir))


DUPLICATE_SCHEDULE_ROWS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM class_schedule GROUP BY ALL HAVING count(*) >= 2"""


def schedule_quality_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term_id: rows, unscheduled rows, rows without course, bad enrolment, repeats."""
    return quality.quality_by_term(class_schedule(spark, tables_dir))


SCHEDULE_QUALITY_BY_TERM_SQL = f"""
SELECT term_id, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE {sql.trimmed('room')} IS NULL OR {sql.trimmed('days')} IS NULL
                   OR {sql.trimmed('time_slot')} IS NULL OR trim(room) IN ('Unknown', 'Arr Arr')
                   OR trim(days) = 'UNKWN' OR trim(time_slot) = 'Unknown')::BIGINT AS n_unscheduled,
  count(*) FILTER (WHERE {sql.trimmed('course')} IS NULL)::BIGINT AS n_no_course,
  count(*) FILTER (WHERE {sql.integer('enrolled')} IS NULL)::BIGINT AS n_bad_enrolment,
  count(*) FILTER (WHERE {sql.integer('enrolled')} < 0)::BIGINT AS n_negative,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM class_schedule AS d
                WHERE d.term_id IS NOT DISTINCT FROM c.term_id) AS x))::BIGINT AS n_repeats
FROM class_schedule AS c GROUP BY term_id"""

"""Timetable and enrolment analytics on Spark.

The package turns a university's raw registrar extracts (class schedule, exam
schedule, department enrolment, raw export lines and the enrolment change
feed) into planning reports: room vacancy, exam reconciliation, course
rankings, department forecasts, class-size reports, data-quality reports and
incrementally maintained tables.

Layout:

* ``functions`` - column expressions shared by every job (text cleaning,
  strict integer parsing, the weekly room grid).
* ``sources`` - readers for the stored tables and raw export lines, and the
  headerless tab-separated report format.
* ``operators`` - lazy ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - complete jobs taking ``(spark, tables_dir)``; they read the
  tables, compose operators and write results where a report is wanted.
* ``streaming`` - Structured Streaming jobs over the change feed and the
  class schedule extracts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

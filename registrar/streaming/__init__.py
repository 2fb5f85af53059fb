"""Structured Streaming jobs over the enrolment change feed and schedule extracts.

Sources are folders of Parquet files that grow as extracts land; each run
processes what has arrived since the last one (``availableNow``) and keeps
its progress and operator state in a checkpoint under
``spark.checkpoint.dir``, so a restart neither loses nor repeats input.
"""

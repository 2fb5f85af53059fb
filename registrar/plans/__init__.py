"""Complete jobs: each takes ``(spark, tables_dir)``, reads the registrar tables
from that folder and returns its result as a DataFrame.

Jobs whose result is a report also write it, as headerless tab-separated text
or as a table, to a new folder under ``spark.checkpoint.dir`` and return the
result read back from what was written.
"""

"""Lazy DataFrame -> DataFrame building blocks of the timetable jobs.

Each function only declares a plan with built-in expressions; Spark chooses
the physical strategy (partial aggregation before each shuffle, broadcast of
small sides, adaptive skew handling).
"""

"""NumPy learners that run on one symbol's rows inside a single Spark task.

MLlib fits a single model per job, but this workload needs many small models: one per symbol, target, fold
and candidate. Spark plans, distributes, scores and ranks the fits, and each fit is a short NumPy routine
on at most one row per trading day. Class labels are 0-based in this package, and a fitted state is a
dictionary of arrays.
"""

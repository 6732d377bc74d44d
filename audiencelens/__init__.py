"""audiencelens: estimate mobile subscribers' gender and age band from app usage, on Spark.

The library turns raw gateway usage logs and a raw app weight file into a per
(subscriber, app) usage summary, folds the app weights into seven demographic
scores per subscriber, and publishes the results as text files and as a keyed
profile store updated by upsert.  Every step is a DataFrame transformation made
of Spark built-ins, so Catalyst plans it and the work scales with the cluster.

Layout:
  functions/  Column expressions: field splitting, day rendering, score arithmetic.
  sources/    Readers and writers: raw tables, text outputs, versioned snapshots.
  operators/  DataFrame -> DataFrame steps: summary, weights, profiles, store, reports.
  plans/      Whole jobs over a folder of input tables: (spark, tables_dir) -> DataFrame.
  streaming/  Structured Streaming versions of the summary and profile jobs.
"""

from audiencelens.schemas import AGE, GENDER, SCORES

__all__ = ["AGE", "GENDER", "SCORES"]

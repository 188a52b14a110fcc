"""tablewash: cleaning and exploratory analysis of large tables on Spark.

Operators are plain functions from DataFrame to DataFrame (or Column to
Column) that compose with ``DataFrame.transform``; Catalyst plans and
optimises the whole chain. The worked jobs in :mod:`tablewash.plans` clean
and explore three datasets (company layoffs, property sales, and epidemic
case and vaccination series), and :mod:`tablewash.streaming` keeps the same
results current while rows arrive.

Subpackages:

- :mod:`tablewash.functions`: column expressions (trimming, dates, casts,
  ratios, case- and accent-insensitive comparison).
- :mod:`tablewash.operators`: row and schema changes, cleaning,
  aggregation, windows, ranking, validation and profiling.
- :mod:`tablewash.sources`: reading tables, typed staging tables,
  snapshots, views and the workspace that holds written tables.
- :mod:`tablewash.plans`: the layoffs, housing and COVID jobs.
- :mod:`tablewash.streaming`: the incremental versions of those jobs.
"""

__version__ = "0.1.0"

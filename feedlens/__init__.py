"""feedlens: product analytics on Spark for an app with a news feed and a messenger.

The library turns two event logs -- feed actions (views and likes) and messages --
into the tables an analytics team maintains: daily KPIs and their report, a daily
slice table by gender, OS and age, A/B-test statistics, retention and lifecycle
tables, and damped-trend forecasts with backtests.

Layout:

* ``feedlens.sources``   -- typed reads of the logs, validation, TSV export parsing,
  incremental landing.
* ``feedlens.functions`` -- Column-level helpers (UTC dates, conditional counts,
  bucket hashing, p-values, distributed ranks).
* ``feedlens.operators`` -- DataFrame-to-DataFrame operators, one module per topic.
* ``feedlens.plans``     -- whole jobs: read tables from a directory, run operators,
  write output tables.
* ``feedlens.streaming`` -- the same tables maintained from the logs read as streams.
"""

__version__ = "0.1.0"

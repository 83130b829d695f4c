"""plantlens: manufacturing and supply-chain analytics on Spark DataFrames.

Operators take DataFrames and return DataFrames built from Spark built-ins, so the
same plan runs in local mode and on a cluster.  Subpackages:

- ``sources``: typed readers for the raw tables and a versioned mart store.
- ``functions``: column helpers (rounding, safe division, tiers and actions).
- ``operators``: staging, OEE, reliability, supply, scoring, risks, forecast,
  data quality, supplier history, reports and what-if scenarios.
- ``plans``: multi-step jobs (mart build, data tests, daily refresh, incremental
  refresh, history replay) and one ``(spark, data_dir)`` job per report.
- ``streaming``: Structured Streaming versions of the incremental figures.
"""

__version__ = "0.1.0"

"""Customer and sales analytics on Spark.

Every job in this package is a composition of DataFrame operators: it reads
Parquet tables, declares the computation with built-in Spark expressions and
lets Catalyst and adaptive query execution choose the physical plan.

Sub-packages:

* ``sources``   -- declared schemas, table loading, CSV import and table sinks.
* ``functions`` -- column expressions (period labels, percent text, bins).
* ``operators`` -- reusable DataFrame operators (parallel ranking,
  statistics, profiling, cleaning filters, hot-key joins, keyed upserts).
* ``plans``     -- the analyses: shop sales and cohorts, bank transaction
  cleaning and RFM segmentation, churn factor statistics and prediction.
* ``streaming`` -- Structured Streaming versions of the feed-driven jobs.
"""

__version__ = "0.1.0"

"""basketlane: Spark-native validation, loading and analytics for online-shop data.

The package validates raw shop exports (users, catalogue, orders, order lines and behaviour
events), quarantines rejected rows with their reasons, checks keys, references and declared
rules, computes revenue, product, customer and behaviour analytics, ingests JSON event batches
and transaction feed files, and runs the same jobs as Structured Streaming queries.

Layout:
  sources/    readers for the raw tables, CSV exports and feed files
  functions/  reusable Column rules (timestamps, amounts, enums, error lists, numbering)
  operators/  DataFrame -> DataFrame operators (validation, integrity, analytics, intake, feeds)
  plans/      multi-step jobs with side effects (loads, refresh, feed processing, stored tables)
  streaming/  the streaming forms of the intake, validation and revenue jobs
  jobs.py     one function per named job, taking (spark, data_root)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""Card-payments analytics on Spark.

Plain DataFrame and Structured Streaming jobs over an acquirer's merchants,
authorisation attempts, fee lines, change feed, terminal telemetry, merchant
text, agent evaluation traces and lookup load-test logs.

Layout:

* ``paysight.sources``   declared table schemas, readers and file sinks
* ``paysight.functions`` column expressions shared by every job
* ``paysight.operators`` reusable relational, document, quality, governance,
  search, text and evaluation operators
* ``paysight.plans``     the payments models: staging, tiers, marts, metrics,
  analyses and table generation
* ``paysight.streaming`` incremental and streaming refresh of the tiers
* ``paysight.jobs``      one ``(spark, tables_dir)`` entry point per query
"""

__version__ = "0.1.0"

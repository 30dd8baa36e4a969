"""skywx: flight-position and city-weather analytics on Apache Spark.

Landed aircraft state vectors and city weather reports are typed into silver
tables, each aircraft position is matched to its nearest weather city with a
grid-bucketed great-circle join, and gold tables (storm impact, flight/weather
history, city weather history) are published in batch, incrementally or as
Structured Streaming queries.

Layout:

* ``sources``   -- declared schemas and readers for landed tables, JSON documents and text lists
* ``functions`` -- Column -> Column helpers (typing, geodesy, time stamps, labels)
* ``operators`` -- DataFrame -> DataFrame transformations (silver, joins, gold, analytics)
* ``plans``     -- layer storage, incremental runs with durable progress, the hourly run
* ``streaming`` -- file-stream ingest and streaming enrichment / aggregation
* ``jobs``      -- one function per published job, taking ``(spark, tables_dir)``
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas group functions,
# streaming batch handlers) are shipped by value, so executors need no install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]

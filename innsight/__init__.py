"""innsight: reservation analytics and occupancy forecasting on Apache Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators, grouped by concern:

* ``innsight.sources``   -- declared schemas, readers, writers, staged tables and the model store
* ``innsight.functions`` -- column expressions (date parsing, number labels) and small numeric helpers
* ``innsight.operators`` -- cleaning, joins, reports, profiling, daily series, features, forecasting
* ``innsight.streaming`` -- Structured Streaming versions of ingestion, change counts, occupancy, scoring
* ``innsight.plans``     -- ready-to-run jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"

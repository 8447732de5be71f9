"""laneway: rolling road-traffic statistics and primary-keyed Parquet tables on Apache Spark.

The package is organised by role:

* ``laneway.sources``   -- the topic record schema, readers, and the keyed-table store.
* ``laneway.functions`` -- column expressions: payload parsing, exact rounded means, epoch helpers.
* ``laneway.operators`` -- DataFrame-to-DataFrame building blocks (readings, windows, reports,
  mutations, change-log application, sketches, forecasting).
* ``laneway.plans``     -- batch jobs that read the stored tables and write results.
* ``laneway.streaming`` -- Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"

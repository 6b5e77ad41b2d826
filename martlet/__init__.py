"""martlet: a Spark-native sales warehouse with run-event lineage.

The library loads customer, order and order-line deliveries into staging
tables, builds an order-level fact table, publishes sales and RFM marts, and
records a run event for every write.  Further Spark jobs turn those run events
into run histories, a dataset catalog and table- and column-level lineage.

Layout:

* ``martlet.sources``   -- reading input tables and landing files, writing
  warehouse tables (atomic swap), JDBC round trips.
* ``martlet.functions`` -- reusable column expressions (money, RFM scores,
  text normalisation, UTC time arithmetic).
* ``martlet.operators`` -- pure ``DataFrame -> DataFrame`` transformations.
* ``martlet.lineage``   -- run-event capture and lineage graph jobs.
* ``martlet.plans``     -- runnable jobs: ``job(spark, base_dir) -> DataFrame``.
* ``martlet.streaming`` -- Structured Streaming intake jobs.
"""

__version__ = "0.1.0"

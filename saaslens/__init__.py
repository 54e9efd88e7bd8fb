"""saaslens: Spark-native analytics and operations diagnostics for a multi-tenant event store.

The package turns the raw material of a columnar event platform -- the typed event table,
the raw stream messages it is fed from, and the telemetry of the store that holds it
(query log, storage parts, replica state, replication queue, stream consumers, consumer
offsets, role grants) -- into reports, alerts, reconciliations and maintenance jobs that run
as ordinary Spark DataFrame plans.

Layout:

* ``functions`` -- Column helpers (readable sizes, white-space folding, month keys, UUID checks).
* ``operators`` -- reusable DataFrame operators (latest row per key, runs of flagged rows,
  ranked top-k, multiset comparison, exact lower quantile).
* ``sources``   -- table loading, stream-message parsing and validation, file listings.
* ``plans``     -- the analytical jobs, one function per report, each also exposed as
  ``run_<name>(spark, data_dir, ...)`` that loads its tables from a folder of Parquet files.
* ``streaming`` -- Structured Streaming ingestion, quarantine and windowed counts.
"""

__version__ = "0.1.0"

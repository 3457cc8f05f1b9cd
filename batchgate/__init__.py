"""batchgate: batch-completion reporting on Spark.

A lot (batch) expects a number of check results, announced by its status
messages. Three check systems (SPC, NCN, CPV) publish results keyed by lot id.
batchgate merges the result feeds per lot, keeps the latest result per check,
joins them to the lot's latest status and emits a completion report each time
the number of results received equals the number expected.

The same rules run over stored message dumps (DataFrames), as scheduled
incremental runs that continue from saved per-lot state, and over live feeds
(Structured Streaming).  Monitoring tables (progress, quarantine, delivery
audits, latencies) are built from the same decoded messages.

Layout:

* ``sources``   - readers for the feed and report dumps, Kafka column mapping,
                  sinks for report messages.
* ``functions`` - column expressions: strict JSON decoding, message order.
* ``operators`` - DataFrame-to-DataFrame building blocks: de-copying,
                  validation, per-lot snapshots and the per-lot running fold.
* ``plans``     - complete jobs that read the tables under a folder and return
                  a result DataFrame.
* ``streaming`` - the live versions of the jobs.
"""

__version__ = "0.1.0"

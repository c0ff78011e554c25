"""netpulse: Spark jobs for network-device activity data and the chat assistant built on it.

The package is a set of lazy ``DataFrame -> DataFrame`` functions grouped by role:

* ``netpulse.sources``   readers and writers (CSV log lines, JDBC inventory, NDJSON chunks, Parquet)
* ``netpulse.functions`` column expressions shared by the operators (text, time, status, ordering)
* ``netpulse.operators`` table transforms: enrichment, reports, timelines, questions, retrieval, chunks
* ``netpulse.plans``     end-to-end batch jobs that write tables (ETL, inventory replace, answering)
* ``netpulse.streaming`` Structured Streaming jobs (gated answer frames, hourly counts, state upserts)

No function collects data to the driver; callers pass the session, paths and vocabulary.
"""

__version__ = "0.1.0"

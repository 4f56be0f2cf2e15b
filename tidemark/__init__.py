"""tidemark: keyed event cleaning and reconciliation on Spark.

The library turns message-topic dumps (key, value, partition, offset,
timestamp) into clean event tables and runs the jobs a stream team needs on
them: windowed deduplication by event id, anti joins that find error events
with no counterpart on the main topic, keyed presence tables with expiry,
JSON decoding and encoding, rekeying, tokenization and word counts, consumer
offset bookkeeping and topic health reports.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the work scales with the
cluster. ``tidemark.plans`` holds ready-made jobs that read a folder of
tables; ``tidemark.streaming`` runs the long-lived jobs as Structured
Streaming queries.
"""

__version__ = "0.1.0"

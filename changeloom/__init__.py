"""changeloom: change-data-capture jobs and reports on Apache Spark.

Raw change messages (Kafka-shaped rows: topic, partition, offset, key, value,
timestamp) are decoded into semi-structured staging rows, reduced to typed
current-state tables and soft-delete audit tables, merged into a conformed
table, and served as aggregate reports. Every operator is a plain
``DataFrame -> DataFrame`` function, shared by the batch jobs in
``changeloom.plans`` and the Structured Streaming jobs in
``changeloom.streaming``.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]

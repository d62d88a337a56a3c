"""Readers and writers: batch tables, change topics (Kafka or files laid out
with Kafka's columns) and the staging, conformed and topic sinks."""

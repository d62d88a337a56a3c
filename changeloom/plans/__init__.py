"""End-to-end jobs. Each takes ``(spark, data_dir)`` (plus keyword
parameters) and returns the result DataFrame; the operators they compose live
in ``changeloom.operators``."""

"""Training-data jobs over documents, web pages and embeddings.

Each module holds one operator; :mod:`changeloom.llm.jobs` applies them to
whole tables. Operators take DataFrames and column names, keep every row, and
leave grouping, joining and sorting to Spark; Python code inside tasks handles
one Arrow batch at a time.
"""

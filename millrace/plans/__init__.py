"""Ready-made jobs: each reads a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables (``charges.parquet``, ``invoice.parquet``, ...).  SQL constants beside a
job state the same result in plain SQL over the tables as views, so the
result can be cross-checked on another engine.
"""

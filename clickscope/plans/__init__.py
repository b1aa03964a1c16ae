"""End-to-end jobs over the shop's tables.  Each public job takes
``(spark, base_dir)`` — the folder holding the Parquet tables — plus optional
parameters, and returns a DataFrame."""

"""The retail warehouse's jobs: staging, gold loads, the daily run, reports, quality checks and analytics.

Every public job takes (spark, source_dir, ...) where source_dir holds the
tables as `<name>.parquet`, and returns a lazy DataFrame.
"""

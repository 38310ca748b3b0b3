"""stratum: a layered retail warehouse (raw, staged, star schema, run summary) built on Spark DataFrames."""

__version__ = "0.1.0"

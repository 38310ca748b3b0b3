"""Access to a folder of Parquet tables, one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazily read tables of one folder; each table is read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def conform(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Select `df` into a target schema: named columns cast to their type, the rest take their default or NULL."""
    from pyspark.sql import functions as F
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_with_defaults(df: DataFrame, path: str, schema, defaults: dict | None = None) -> DataFrame:
    """Append rows to a Parquet table, creating it if absent; columns not given take defaults.

    Returns the whole table after the append. An absent table reads as empty.
    """
    conform(df, schema, defaults).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)

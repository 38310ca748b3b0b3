"""Packing flat rows into semi-structured records and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pack_json(columns: list[str]) -> Column:
    """JSON object text with exactly these keys; NULL fields are kept as JSON null, texts unchanged."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def unpack_json(raw, columns: list[str]) -> Column:
    """Struct of the named text fields of a JSON object column (a missing key or JSON null gives NULL)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.from_json(raw, text_schema(columns))

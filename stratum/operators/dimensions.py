"""Dimension maintenance as functions (target, source, ...) -> new target.

Each operator returns the whole new dimension as a lazy plan; the caller writes
it to a fresh location, so the old version stays readable until the new one is
committed. Source rows are reduced to one per natural key before any join, so
the join never multiplies target rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.keys import assign_surrogate_keys, max_key


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the one with the greatest `order_cols` (ties go to the greatest row).

    An aggregate of max(struct) instead of a ranking window: it is combined
    map-side, so a key holding a large share of rows never gathers in one task.
    """
    value_cols = [c for c in df.columns if c not in keys]
    ordered = order_cols + [c for c in value_cols if c not in order_cols]
    return (df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]))


def current_versions(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    return dim.where(F.col(flag))


def changed_condition(old_cols: list[Column], new_cols: list[Column], null_safe: bool = False) -> Column:
    """True when any tracked column differs. By default a NULL on either side is no change."""
    parts = []
    for o, n in zip(old_cols, new_cols):
        parts.append(~o.eqNullSafe(n) if null_safe else F.coalesce(o != n, F.lit(False)))
    cond = parts[0]
    for p in parts[1:]:
        cond = cond | p
    return cond


def detect_changes(target: DataFrame, source: DataFrame, key: str, tracked: list[str],
                   null_safe: bool = False) -> DataFrame:
    """Pairs of a current target row and a source row with the same key whose tracked columns differ.

    Columns: the target's columns, plus `new_<c>` for each tracked column.
    """
    src = source.select(key, *[F.col(c).alias(f"new_{c}") for c in tracked])
    pairs = current_versions(target).join(src, key, "inner")
    return pairs.where(changed_condition([F.col(c) for c in tracked],
                                         [F.col(f"new_{c}") for c in tracked], null_safe))


def scd1_upsert(target: DataFrame, source: DataFrame, key: str, sk: str, values: list[str]) -> DataFrame:
    """Type 1 upsert: matched keys take the source values (NULLs included) and keep their surrogate key;
    absent keys stay as they are; new keys get fresh surrogate keys above the largest in use.

    `source` must hold one row per key (see latest_per_key).
    """
    src = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in values], F.lit(True).alias("_matched"))
    existing = target.join(src, key, "left").select(
        sk, key,
        *[F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) for c in values])
    # only the target's keys that the source has are needed to tell which source rows are new
    held = target.select(key).join(src.select(key), key, "left_semi")
    new_rows = source.select(key, *values).join(held, key, "left_anti")
    keyed = assign_surrogate_keys(new_rows, sk, [key] + values, start_after=max_key(target, sk))
    return existing.unionByName(keyed.select(sk, key, *values)).select(*target.columns)


def scd2_apply(target: DataFrame, source: DataFrame, key: str, tracked: list[str],
               attributes: dict[str, str], sk: str, run_date, start_col: str = "effective_start_date",
               end_col: str = "effective_end_date", flag: str = "is_current", null_safe: bool = False) -> DataFrame:
    """Type 2 update.

    Expire: a current row whose key is in the source and whose tracked columns
    differ gets end = run_date - 1 and flag false. Insert: every source key left
    without a current row gets a new current version starting on run_date.
    Everything else is unchanged.

    `source` holds one row per key; `attributes` maps each dimension column to
    the source column that fills it in new versions.
    """
    run_date = F.lit(run_date).cast("date") if not isinstance(run_date, Column) else run_date
    src = source.select(key, *[F.col(c).alias(f"_src_{c}") for c in tracked], F.lit(True).alias("_in_src"))
    joined = target.join(src, key, "left")
    expire = (F.col(flag) & F.coalesce(F.col("_in_src"), F.lit(False))
              & changed_condition([F.col(c) for c in tracked], [F.col(f"_src_{c}") for c in tracked], null_safe))
    marked = joined.withColumn("_expire", expire)
    updated = marked.select(
        *[F.when(F.col("_expire"), F.date_sub(run_date, 1)).otherwise(F.col(c)).alias(c) if c == end_col
          else F.when(F.col("_expire"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == flag
          else F.col(c)
          for c in target.columns])
    still_current = marked.where(F.col(flag) & ~F.col("_expire")).select(key).distinct()
    inserts = source.join(still_current, key, "left_anti").select(
        *[F.col(src_col).alias(dim_col) for dim_col, src_col in attributes.items()])
    keyed = assign_surrogate_keys(inserts, sk, list(attributes), start_after=max_key(target, sk))
    schema = dict(target.dtypes)
    new_versions = keyed.select(
        *[F.col(c) if c in attributes or c == sk
          else run_date.alias(c) if c == start_col
          else F.lit(None).cast("date").alias(c) if c == end_col
          else F.lit(True).alias(c) if c == flag
          else F.lit(None).cast(schema[c]).alias(c)
          for c in target.columns])
    return updated.unionByName(new_versions)


def insert_missing(target: DataFrame, candidates: DataFrame, key: str, sk: str,
                   defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append-only dimension: add each distinct non-NULL candidate key not yet present."""
    fresh = (candidates.select(key).where(F.col(key).isNotNull()).distinct()
             .join(target.select(key), key, "left_anti"))
    keyed = assign_surrogate_keys(fresh, sk, [key], start_after=max_key(target, sk))
    defaults = defaults or {}
    schema = dict(target.dtypes)
    added = keyed.select(*[F.col(c) if c in (key, sk)
                           else defaults.get(c, F.lit(None)).cast(schema[c]).alias(c)
                           for c in target.columns])
    return target.unionByName(added)


def missing_keys(candidates: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key is NOT IN the target's keys, with SQL's NULL rule.

    A NULL key in the target makes membership unknown for every candidate, so
    the result is then empty; a NULL candidate key never qualifies.
    """
    target_has_null = target.where(F.col(key).isNull()).exists()
    return (candidates.where(F.col(key).isNotNull())
            .join(target.select(key), key, "left_anti")
            .where(~target_has_null))

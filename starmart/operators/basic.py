"""Projection, renaming, derived columns, NULL filling, previews and duplicates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep the given columns in the given order; a missing column is an error."""
    return df.select(*columns)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (old -> new); every old name must exist."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(dict(mapping))


def derive(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns: an existing name is replaced in place, a new one goes last."""
    return df.withColumns(dict(expressions))


def apply_if_present(df: DataFrame, column: str, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``fn(df)`` if ``column`` (exact, case-sensitive) is a column of ``df``, else ``df``."""
    return fn(df) if column in df.columns else df


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column.  Empty and blank strings are values and stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """First ``n`` rows.  With ``order_by`` the result is repeatable: Spark plans a
    distributed top-k (each task keeps its best ``n``), not a global sort."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """``(n_rows)`` as a one-row DataFrame, counted with partial aggregation."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep rows equal in every column (or in ``keys``) once; NULLs equal NULLs."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()

"""Schema checks that run before any job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming an absent column."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")
    return df

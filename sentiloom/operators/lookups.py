"""Small lookup tables (shorthand, emoji, lemmas, translations) as plan literals.

A lookup is inlined into the plan as a map or array literal only after its
row count has been checked against ``MAX_INLINE_ENTRIES``; larger tables take
the join paths of the callers instead of being pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is inlined into the plan as a literal.
MAX_INLINE_ENTRIES = 5_000


class LookupTooLarge(ValueError):
    pass


def bounded_count(df: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> int:
    """Row count of ``df`` if it is at most ``limit``, else ``limit + 1``.

    Only ``limit + 1`` rows are ever counted, so the check is cheap even when
    the table is huge.
    """
    return df.limit(limit + 1).count()


def is_small(df: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> bool:
    return bounded_count(df, limit) <= limit


def collect_pairs(
    df: DataFrame, key: str, value: str, order_by: str | None = None,
    limit: int = MAX_INLINE_ENTRIES,
) -> list[tuple[str, str]]:
    """Key/value pairs of a small table, in ``order_by`` order.

    Raises :class:`LookupTooLarge` above ``limit`` rows.
    """
    rows_df = df.select(F.col(key).alias("k"), F.col(value).alias("v"),
                        *( [F.col(order_by).alias("o")] if order_by else []))
    rows = rows_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"lookup has more than {limit} rows")
    if order_by:
        rows = sorted(rows, key=lambda r: (r["o"] is None, r["o"]))
    return [(r["k"], r["v"]) for r in rows]


def collect_map(
    df: DataFrame, key: str, value: str, order_by: str | None = None,
    limit: int = MAX_INLINE_ENTRIES,
) -> dict[str, str]:
    """A small table as a dict; with ``order_by``, later rows win on repeated keys."""
    out: dict[str, str] = {}
    for k, v in collect_pairs(df, key, value, order_by, limit):
        if k is not None:
            out[k] = v
    return out


def latest_per_key(df: DataFrame, key: str, value: str, order_by: str) -> DataFrame:
    """One row per key, the value of its largest ``order_by`` (for the join path)."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.col(value), F.col(order_by)).alias(value))
    )

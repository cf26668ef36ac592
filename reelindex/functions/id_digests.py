"""Hash ids to two 64-bit values, for shuffles where ids are only compared and would dominate the shuffle size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest_columns(prefix: str) -> list[str]:
    return [f"{prefix}_high", f"{prefix}_low"]


def _digest_hashes(id_col: str) -> list[Column]:
    return [
        F.when(F.isnotnull(id_col), F.xxhash64(F.lit(seed), id_col)) for seed in (1, 2)
    ]


def id_digest(id_col: str, prefix: str) -> list[Column]:
    """Return select expressions for ``digest_columns(prefix)``. A null id yields nulls, so it never matches."""
    return [
        expr.alias(alias)
        for expr, alias in zip(
            _digest_hashes(id_col), digest_columns(prefix), strict=True
        )
    ]


def digest_join_condition(id_col: str, prefix: str) -> list[Column]:
    """Build the join condition between an id and its digest. Consecutive joins on the same id share a shuffle."""
    return [
        expr == F.col(alias)
        for expr, alias in zip(
            _digest_hashes(id_col), digest_columns(prefix), strict=True
        )
    ]

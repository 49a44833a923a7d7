"""Reproducible, partitioning-independent assignment of titles to hold-out sets and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_hash(bibnum: str | Column = "item_bibnum", seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<bibnum>') as an unsigned number (null for a null bibnum)."""
    b = F.col(bibnum) if isinstance(bibnum, str) else bibnum
    digest = F.md5(F.concat(F.lit(f"{seed}:"), b.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def held_out(bibnum: str | Column = "item_bibnum", seed: int = 42, one_in: int = 10) -> Column:
    """True for about one title in ``one_in``; a null title number trains."""
    return F.coalesce(title_hash(bibnum, seed) % one_in == 0, F.lit(False))


def fold(bibnum: str | Column = "item_bibnum", k: int = 5, seed: int = 42) -> Column:
    """Cross-validation fold 0..k-1 of a title; a null title number is fold 0."""
    return F.coalesce(title_hash(bibnum, seed) % k, F.lit(0)).cast("int")

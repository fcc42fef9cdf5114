"""Reproducible uniform draws as column expressions.

Due times are spread with random hours and minutes.  Spark's ``rand`` depends
on partitioning, so a rerun or a retried task could move a due time.  Instead a
draw is derived from a hash of the seed and the row's identity: the first eight
hex digits of ``md5(seed:period_id:state:reminder_count:tag)`` give an integer
``H``, and a draw from ``n`` values is ``H mod n``.  The same inputs always give
the same draw, in any partitioning, batch split or engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_index(seed: str | int, keys: list[Column], tag: str, n: Column | int) -> Column:
    """A uniform integer in ``0 .. n-1`` derived from ``seed``, ``keys`` and ``tag``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys], F.lit(tag))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    n = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(h, n.cast("bigint")).cast("int")


def draw_between(seed: str | int, keys: list[Column], tag: str,
                 lo: Column | int, hi: Column | int) -> Column:
    """A uniform integer in ``lo .. hi`` (both ends included)."""
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return lo + draw_index(seed, keys, tag, hi - lo + 1)

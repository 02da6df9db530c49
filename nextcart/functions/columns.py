"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split tags an order can carry once normalised.
EVAL_SETS = ("prior", "train", "test")


def normalised_tag(col: str | Column) -> Column:
    """Split tag trimmed of surrounding white space and lower-cased (`` PRIOR`` -> ``prior``)."""
    return F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))


def nan_to_null(col: str | Column) -> Column:
    """A floating column with NaN turned into NULL; other values unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def present(col: str | Column, floating: bool = False) -> Column:
    """True when the value is not NULL and, for floating columns, not NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) if floating else c.isNotNull()


def md5_unit_hash(text: Column, hex_digits: int = 8) -> Column:
    """The first ``hex_digits`` hex digits of ``md5(text)`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("bigint")


def log_loss(z: str | Column, y: str | Column) -> Column:
    """Logistic loss of logit ``z`` against 0/1 label ``y``, finite for any ``z``.

    ``max(z, 0) - z * y + ln(1 + exp(-|z|))`` is the numerically stable form
    of binary cross-entropy on logits.
    """
    z = F.col(z) if isinstance(z, str) else z
    y = F.col(y) if isinstance(y, str) else y
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def dot(u: str | Column, v: str | Column, k: int) -> Column:
    """Dot product of two length-``k`` double arrays, unrolled into ``k`` terms.

    Unrolling keeps the expression inside generated code (``zip_with`` and
    ``aggregate`` are interpreted).  A missing array contributes 0.
    """
    u = F.col(u) if isinstance(u, str) else u
    v = F.col(v) if isinstance(v, str) else v
    if k == 0:
        return F.lit(0.0)
    total = F.get(u, 0) * F.get(v, 0)
    for i in range(1, k):
        total = total + F.get(u, i) * F.get(v, i)
    return F.coalesce(total, F.lit(0.0))


def ideal_dcg_table(k: int) -> list[float]:
    """Ideal DCG for 1..k relevant items with linear gain: ``sum 1/log2(i + 1)``."""
    out, acc = [], 0.0
    for i in range(1, k + 1):
        acc += 1.0 / math.log2(i + 1)
        out.append(acc)
    return out

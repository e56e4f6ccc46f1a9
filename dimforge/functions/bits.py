"""Activity bitmaps: a list of active dates packed into the bits of a bigint.

Bit positions are counted from the least significant bit.  With a width of 32
the most significant used bit is 31.  Values are kept in a ``bigint`` so that
bit 31 is not a sign bit, and shift counts are filtered to ``0..63`` first
because Spark's shifts wrap their count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_32_BITS = (1 << 32) - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ages(dates: str | Column, snapshot: str | Column) -> Column:
    """Array of ages in days (``snapshot - d``) of the dates in ``dates``."""
    return F.transform(_col(dates), lambda d: F.datediff(_col(snapshot), d))


def pack_ages(age_list: Column, *, width: int = 32, first_age: int = 0) -> Column:
    """OR of ``1 << (width - 1 - (age - first_age))`` over the ages in range.

    Ages ``first_age .. first_age + width - 1`` set one bit each (the most
    significant for ``first_age``); other ages set nothing.
    """
    if not 1 <= width <= 63:
        raise ValueError("width must be between 1 and 63")
    top = width - 1 + first_age
    in_range = F.filter(age_list, lambda k: (k >= first_age) & (k <= top))
    return F.aggregate(
        in_range,
        F.lit(0).cast("bigint"),
        lambda acc, k: acc.bitwiseOR(_shift_one(F.lit(top) - k)),
    )


def _shift_one(count: Column) -> Column:
    """``1L << count`` for a column count (``F.shiftleft`` takes only literals)."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), count)


def bit_weight(age: str | Column, *, width: int = 32, first_age: int = 0) -> Column:
    """Weight ``1 << (width - 1 - (age - first_age))``, or 0 outside the bits."""
    a = _col(age)
    top = width - 1 + first_age
    return F.when((a >= first_age) & (a <= top), _shift_one(F.lit(top) - a)).otherwise(
        F.lit(0).cast("bigint")
    )


def bit_string(bits: str | Column, width: int = 32) -> Column:
    """The low ``width`` bits as ``'0'``/``'1'`` text, most significant first."""
    return F.lpad(F.bin(_col(bits)), width, "0")


def top_bits_mask(n: int, width: int = 32) -> int:
    """Mask of the ``n`` most significant of ``width`` bits."""
    return ((1 << n) - 1) << (width - n)


def any_bit(bits: str | Column, mask: int) -> Column:
    """True when ``bits`` has any bit of ``mask`` set."""
    return _col(bits).bitwiseAND(F.lit(mask).cast("bigint")) != 0

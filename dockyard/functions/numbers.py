"""Number handling: text compared with numbers, and exact rounded means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.schemas import NUMBER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_as_decimal(text: Column | str, scale: int = 18) -> Column:
    """Read text as a decimal number, surrounding white space ignored.

    Letters, empty text and NULL give NULL instead of an error, so comparing a
    text code with a number simply does not match non-numeric codes.
    """
    return _col(text).try_cast(T.DecimalType(38, scale))


def text_equals_number(text: Column | str, number) -> Column:
    """True where the text reads as a number equal to ``number``.

    ``'448'``, ``'0448'``, ``' 448 '`` and ``'448.0'`` equal 448; ``'448.4'``,
    ``'JC012'`` and NULL do not (NULL compares as false, not unknown).
    """
    value = text_as_decimal(F.trim(_col(text)))
    return F.coalesce(value == F.lit(Decimal(str(number))), F.lit(False))


def rounded_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """``total / count`` rounded once, exactly, halves away from zero.

    Averaging a decimal(38,0) column in Spark yields scale 4, and rounding that
    again rounds twice (0.12496 would become 0.13).  Here the rounded value is
    computed in whole numbers: ``(|s| * 2 * 10^p + n) div (2 * n)``, signed
    back, then scaled.  NULL when the count is zero or NULL.
    """
    s = _col(total).cast(NUMBER)
    n = _col(count).cast(NUMBER)
    factor = 10 ** places
    numerator = F.abs(s) * F.lit(2 * factor) + n
    denominator = n * F.lit(2)
    # Whole-number quotient: subtracting the remainder first keeps the
    # decimal division exact however large the count is.
    magnitude = ((numerator - numerator % denominator) / denominator).cast(NUMBER)
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    scaled = (signed * F.lit(Decimal(1).scaleb(-places))).cast(T.DecimalType(38, places))
    return F.when(n > 0, scaled)

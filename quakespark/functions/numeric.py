"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a double half up to ``places`` decimals.

    The value is first fixed to nine decimals so that binary noise in a
    mean (2.67499999... for 2.675) does not decide the rounding direction.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v.try_cast("decimal(28,9)"), places).cast("double")

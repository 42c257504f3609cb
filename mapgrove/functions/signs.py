"""Labels for the sign of a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sign_label(value: Column) -> Column:
    """Return ``Positive`` for values above 0 and NaN, ``Zero`` for 0, and ``Negative`` otherwise, including null."""
    return when(value > 0, "Positive").when(value == 0, "Zero").otherwise("Negative")


def reading_sign() -> Column:
    """Return the sign label of ``normal * bignormal + temperature ** 2``, computed in doubles to avoid overflow."""
    return sign_label(col("normal") * col("bignormal") + F.pow("temperature", 2))

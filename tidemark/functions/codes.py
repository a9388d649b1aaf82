"""Administrative codes with a fixed width and a prefix hierarchy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of


def repair_code(c: Column | str, width: int = 6) -> Column:
    """Digits only (NULL gives ''); one lost leading zero is restored only
    when the code is exactly one digit short. Longer or shorter codes stay as
    they are so that a later rule can reject them."""
    digits = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), "[^0-9]", "")
    return F.when(F.length(digits) == width - 1, F.concat(F.lit("0"), digits)).otherwise(digits)


def prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (a parent level of a hierarchical code)."""
    return F.substring(col_of(c), 1, n)

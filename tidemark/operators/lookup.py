"""Lookups against code catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_code(
    df: DataFrame, col: str, codes: DataFrame, code_col: str, unknown: int, out: str, out_type: str = "int"
) -> DataFrame:
    """Replace ``col`` by its catalogue code, or by ``unknown`` when the value is
    NULL or not listed. The planner picks the join by the catalogue's size."""
    key = f"_code_{out}"
    catalogue = codes.select(F.col(code_col).cast("long").alias(key)).where(F.col(key).isNotNull()).distinct()
    joined = df.join(catalogue, df[col].cast("long") == catalogue[key], "left")
    return joined.withColumn(out, F.coalesce(F.col(key), F.lit(unknown)).cast(out_type)).drop(key)

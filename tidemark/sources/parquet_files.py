"""Monthly Parquet files with drifting physical schemas.

Files of different months spell some columns differently and store some as
32- instead of 64-bit integers; later files add columns. Each file is read
with its own footer schema and aligned to one declared schema: spelling
variants (matched without regard to case) fill the same column, types are
cast to the declared ones, columns a file lacks are NULL and undeclared
columns are dropped before anything else is read, so the scan reads only the
declared columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_columns(df: DataFrame, declared: T.StructType, variants: Mapping[str, Sequence[str]] | None = None) -> list[Column]:
    """Columns of ``declared``, each the first non-NULL of its spellings present."""
    variants = variants or {}
    by_lower: dict[str, list[str]] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), []).append(c)
    out = []
    for field in declared.fields:
        spellings = [field.name, *variants.get(field.name, [])]
        present = [c for s in dict.fromkeys(x.lower() for x in spellings) for c in by_lower.get(s, [])]
        casts = [F.col(f"`{c}`").cast(field.dataType) for c in present]
        value = casts[0] if len(casts) == 1 else F.coalesce(*casts) if casts else F.lit(None).cast(field.dataType)
        out.append(value.alias(field.name))
    return out


def read_declared(spark: SparkSession, files: Mapping[str, str], declared: T.StructType,
                  variants: Mapping[str, Sequence[str]] | None = None, name_col: str = "_file_name") -> DataFrame:
    """All ``files`` (source name -> path) aligned to ``declared``, plus the
    source name of each row in ``name_col``."""
    frames = []
    for name, path in files.items():
        df = spark.read.parquet(path)
        frames.append(df.select(*align_columns(df, declared, variants), F.lit(name).alias(name_col)))
    return reduce(DataFrame.unionByName, frames)

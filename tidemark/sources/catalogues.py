"""Reference catalogues as CSV files with declared types.

Types are never inferred: codes keep their leading zeros. A missing value is
written as ``\\N``, so it stays apart from empty text and from placeholders such
as ``N/A``; quotes, line breaks and outer spaces survive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import Store

MISSING = "\\N"
CSV_OPTIONS = {"header": True, "nullValue": MISSING, "emptyValue": "", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@dataclass(frozen=True)
class Catalogue:
    """A catalogue's columns with their types, and which of them hold its code and name."""

    schema: str
    code: str
    name: str


CATALOGUES = {
    "zones": Catalogue("LocationID int, Borough string, Zone string, service_zone string", "LocationID", "Zone"),
    "vendors": Catalogue("code int, name string", "code", "name"),
    "payment_types": Catalogue("code int, name string", "code", "name"),
    "rate_codes": Catalogue("code int, name string", "code", "name"),
    "services": Catalogue("servicio_id int, servicio_nombre string, servicio_clave string, servicio_slug string", "servicio_id", "servicio_nombre"),
    "population": Catalogue("canton_codigo string, canton_nombre_inec string, anio int, poblacion int", "canton_codigo", "canton_nombre_inec"),
    "holidays": Catalogue("fecha date, nombre_feriado string", "fecha", "nombre_feriado"),
}


def write_catalogue(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV. A text equal to the mark of missing values could not be read back and is refused."""
    texts = [F.col(c) == MISSING for c, t in df.dtypes if t == "string"]
    if texts and not df.where(reduce(Column.__or__, texts)).isEmpty():
        raise ValueError(f"a text equals {MISSING}, which stands for a missing value")
    df.write.options(**CSV_OPTIONS).option("quoteAll", True).csv(path)


def read_catalogue(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV catalogue. A value that does not fit its declared type is an error."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).options(multiLine=True, mode="FAILFAST").csv(path)


def load_catalogues(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Load ``<folder>/<name>.csv`` of every catalogue into a table of its own.

    Returns one row per entry with its ``catalogue``, ``code`` and ``name`` as
    text, and the year and population where there are any.
    """
    parts = []
    for name, catalogue in CATALOGUES.items():
        table = store.stage(f"catalogue_{name}", read_catalogue(spark, f"{folder}/{name}.csv", catalogue.schema))
        numbers = [(F.col(c) if c in table.columns else F.lit(None)).cast("int").alias(c) for c in ("anio", "poblacion")]
        parts.append(table.select(F.lit(name).alias("catalogue"), F.col(catalogue.code).cast("string").alias("code"),
                                  F.col(catalogue.name).alias("name"), *numbers))
    return reduce(DataFrame.unionByName, parts)

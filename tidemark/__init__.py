"""tidemark: monthly-file ELT on Spark.

Loads monthly Parquet and CSV files idempotently with lineage and audit logs,
standardises rows and quarantines invalid ones with a reason, refreshes only the
months that changed, builds star schemas, flags incomplete months, runs data
checks and profiles, and produces dense entity-by-day feature tables.

Every operator is a plain function over DataFrames or Columns, so Catalyst
plans the whole job; the ``plans`` package composes them into the cab-trip and
emergency-incident jobs.
"""

__version__ = "0.1.0"

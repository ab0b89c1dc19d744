"""leadflow: multi-tenant CRM lead ingest, cleaning, attribution and daily sales reports on Spark.

The package is organised as
  functions/  column expressions (text cleaning, phones, custom fields, attribution, times)
  sources/    readers for landed lead pages, dictionary payloads and raw files
  sinks/      writers for the lead fact log, dimensions, CSV and JSON exports
  operators/  DataFrame -> DataFrame steps (tenants, flattening, versions, reports, sync state)
  plans/      end-to-end jobs, one per query, taking (spark, tables_dir, **params)
  streaming/  Structured Streaming ingest of landed pages
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

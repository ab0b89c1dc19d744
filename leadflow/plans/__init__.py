"""End-to-end jobs.  Each takes (spark, tables_dir, **params) and returns a DataFrame."""

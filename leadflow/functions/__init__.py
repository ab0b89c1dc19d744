"""Column expressions built only from Spark SQL built-in functions."""

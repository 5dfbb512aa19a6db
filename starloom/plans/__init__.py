"""Whole jobs over a folder of source tables: the warehouse, its cube, customer cleaning and
the title catalogue. Each job function takes ``(spark, source_dir)`` and returns a DataFrame."""

"""Composed jobs over a folder of raw tables: models, marts, reports, data
tests, quality runs and exports. Each public job takes ``(spark, data_dir)``
plus keyword parameters and returns a DataFrame."""

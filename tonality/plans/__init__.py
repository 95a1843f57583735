"""Whole jobs bound to a folder of Parquet tables. Every job takes ``(spark, root)``."""

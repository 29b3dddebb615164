"""Whole queries over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one ``<table>.parquet`` per input table.  Where a query's result is fully
determined, a DuckDB statement computing the same rows sits beside it as a ``*_SQL``
constant and the tests compare the two.
"""

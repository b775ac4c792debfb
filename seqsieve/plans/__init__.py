"""Predefined queries over the tables in a data directory. Each takes ``(spark, data_dir)``.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant gives a simple reference
implementation in DuckDB's dialect. The tests compare the two.
"""

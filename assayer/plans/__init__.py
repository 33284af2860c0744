"""Jobs and queries over a folder of tables: each public function takes
``(spark, tables_dir)`` and returns a DataFrame.

Reference SQL constants next to a query state the same result in plain SQL over
the same tables (as DuckDB views named like the tables); the test-suite runs
both and compares.
"""

"""Reports and jobs over the archive's tables, exposed as functions of ``(spark, data_dir)``.

Jobs that write output run in a new scratch folder and return the data they wrote. Queries that can
be expressed in SQL have an equivalent DuckDB statement, and the tests compare the two results.
"""

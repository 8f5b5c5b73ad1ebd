"""Predefined queries over an export folder, each a function of ``(spark, data_dir)``.

Each query passes the tables to an operator or job. Queries that write data use a new scratch folder
and return the result read back from it, so the export is never modified. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

from datetime import date

# The export date, used in place of the current date unless a query is given a different ``as_of``.
AS_OF = date(2024, 9, 1)

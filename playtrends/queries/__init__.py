"""Query entry points, each taking a Spark session and a folder of input tables.

Dates and limits are keyword arguments; see ``defaults`` for default values. Queries that write
tables use ``target`` or, if it is omitted, a new folder under ``spark.checkpoint.dir``.

Each module with exact results has a ``*_sql`` reference implementation in plain DuckDB SQL,
without the optimizations that make the Spark plans scale. The tests compare the two.
"""

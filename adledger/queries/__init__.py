"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that run a job create a warehouse in the session's shared directory and return the job's
stored output. Where a result can be expressed in SQL, a file of the same name next to the query
provides a DuckDB reference implementation; see :mod:`adledger.queries.definitions`.
"""

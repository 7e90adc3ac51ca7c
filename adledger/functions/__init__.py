"""Row-level expressions, all built from native Spark functions.

Each helper takes column names or SQL expressions and returns a Spark SQL string for use in
``selectExpr``, ``where``, ``expr`` or ``spark.sql``. SQL strings are easy to compose, and a large
expression reaches the JVM in one call rather than one call per node.
"""

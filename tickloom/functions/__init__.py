"""Column expressions built as Spark SQL strings.

The helpers take and return SQL strings, so they work with ``selectExpr``, ``where`` and
``spark.sql``, and a large expression needs a single JVM call instead of one per operator.
"""

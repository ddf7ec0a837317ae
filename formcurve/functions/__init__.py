"""Reusable column expressions.

These functions take and return Spark SQL expression strings, so the same helper works with
``selectExpr``, ``functions.expr`` and ``spark.sql``. All of them compile to built-in expressions.
"""

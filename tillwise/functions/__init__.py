"""Spark SQL expression builders for row-level calculations.

Each function takes column names (or other expressions) and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. The JVM parses each string in a single call, which keeps planning fast even
for long rule chains. The expressions run in generated code, without Python UDFs.
"""

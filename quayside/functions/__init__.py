"""Column-level expression helpers.

Except for the UDFs in ``python_literals``, these functions take and return Spark SQL expression strings
for use with ``selectExpr``, ``where`` or ``F.expr``. Tables here have up to 129 columns, and with SQL
strings a conversion takes one JVM call per column instead of dozens.
"""

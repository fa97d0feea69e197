"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings for ``selectExpr``, ``where`` or ``F.expr``. A wide
projection therefore needs a few JVM calls instead of thousands, and runs in generated code.
"""

"""Builders for Spark SQL expression strings.

Functions take and return expression strings, so they compose freely and work in ``selectExpr``, ``where``,
``functions.expr`` and ``spark.sql``. A string also reaches the JVM in one call, whereas a tree of ``Column``
objects needs several calls per node, which adds seconds per query on a 70-column table.
"""

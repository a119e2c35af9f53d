"""Column expressions built as Spark SQL strings.

Feature tables have hundreds of columns. Passing Spark one string per column builds such a plan
about six times faster than composing ``Column`` objects, where every operator is a JVM call.
Use the results in ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""

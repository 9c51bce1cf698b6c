"""Column -> Column helpers built only from Spark's built-in functions.

Everything here stays inside whole-stage code generation; none of it is a
Python UDF.
"""

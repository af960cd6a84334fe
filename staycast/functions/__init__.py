"""Column expressions that use only built-in Spark functions.

A ``str`` parameter that represents an input value accepts a column name or any other SQL expression.
"""

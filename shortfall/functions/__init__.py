"""Expression helpers that use only built-in Spark functions, so they run entirely in the JVM.

They take column names or SQL strings and return a ``Column``, or a SQL string if they are meant to
be nested. Parsing an expression takes one Py4J call, whereas chaining ``Column`` operators takes
many, which adds up to seconds in a large plan.
"""

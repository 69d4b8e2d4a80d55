"""Column expression helpers. Arguments are column names or SQL expressions, so helpers compose as strings.

The library builds its wide expressions from SQL strings throughout: every Column method is a JVM call, and the
thousands that a model run would need add seconds of overhead before any data is read.
"""

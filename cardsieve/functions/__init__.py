"""Scalar helper functions.

Most take and return Spark SQL expression strings, so a wide projection needs a single JVM call
rather than several per ``Column`` operator.
"""

"""Spark jobs that turn daily drops of JSON vulnerability advisories into queryable tables."""

__version__ = "0.1.0"

"""A lakehouse for aircraft accident reports, built from Spark jobs."""

__version__ = "0.1.0"

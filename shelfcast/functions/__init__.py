"""Spark SQL expression strings shared by all jobs."""

"""Data quality: profiling, duplicate detection, coverage and declarative assertions."""

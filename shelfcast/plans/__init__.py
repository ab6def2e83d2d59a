"""End-to-end batch jobs, from CSV extracts to marts and a saved model."""

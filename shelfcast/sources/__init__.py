"""I/O for CSV extracts, store uploads, warehouse tables and scratch space."""

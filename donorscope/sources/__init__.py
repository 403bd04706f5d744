"""Table schemas, readers, writers and input checks."""

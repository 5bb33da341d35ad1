"""Table-level jobs built from DataFrame operations."""

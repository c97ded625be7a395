"""Reading stored tables and request feeds, and writing job outputs."""

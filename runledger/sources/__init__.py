"""I/O for registries, CSV files, the write feed and crash-safe job outputs."""

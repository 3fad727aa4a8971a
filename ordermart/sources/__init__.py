"""I/O for reading source tables and for storing, exporting and reloading results."""

"""I/O for input tables, downloaded files and job outputs."""

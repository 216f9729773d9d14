"""Table-backed experiment tracking and model registry."""

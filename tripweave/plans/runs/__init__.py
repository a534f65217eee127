"""End-to-end pipeline runs, from source files to published tables."""

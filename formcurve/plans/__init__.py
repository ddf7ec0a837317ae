"""Batch jobs that chain operators and write the results. Each is safe to rerun if interrupted."""

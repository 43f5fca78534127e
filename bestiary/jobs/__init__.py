"""Batch job entry points. Each reads from and writes to paths, and is safe to rerun after a failure."""

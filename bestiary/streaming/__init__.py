"""Streaming entry points. Each run processes the available data and stops; the next resumes from its checkpoint.

Arbitrarily late rows are accepted, so a watermark could never evict state. These jobs therefore
keep their state in Parquet tables rather than executor memory. Every write is labelled with
its micro-batch, so replaying a batch after a failure is idempotent.
"""

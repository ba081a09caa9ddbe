"""Batch jobs that take paths, persist their results and are safe to rerun after an interruption."""

"""Batch jobs: each reads its inputs, writes to an output directory and returns its main result."""

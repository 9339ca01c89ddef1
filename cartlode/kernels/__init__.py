"""Compute kernels that run inside Spark tasks, each on one bounded block of Arrow data.

Kernels only access their own block. The operators partition the data and combine the results.
"""

"""Readers for baskets, itemsets and rules, and writers for result files and tables."""

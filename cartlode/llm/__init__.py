"""Prepare text corpora for language-model training: filter, deduplicate, redact and pack.

Documents are a DataFrame with an integer `doc_id` and a string `text`. Unless an operator says
otherwise, null text is treated as empty, text is never truncated, each input row produces one
output row, and empty input produces an empty result. Operators that add columns pass the other
columns through, overwriting any that share a name with an added column.
"""

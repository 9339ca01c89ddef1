"""Query plan utilities shared by the operators: checkpoints, size-aware joins and global ranks."""

"""Models trained on baskets, for tasks that go beyond frequent itemset mining."""

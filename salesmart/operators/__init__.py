"""Distributed building blocks the reports share: star joins, running sums, itemsets."""

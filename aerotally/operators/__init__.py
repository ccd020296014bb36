"""Domain-free DataFrame operators: joins, ranks, extremes, counts, checks."""

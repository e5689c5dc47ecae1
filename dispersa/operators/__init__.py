"""DataFrame operators: counting, sketches, partitioning, distances, diameter,
farthest-first traversal, greedy matching and diversity selection."""

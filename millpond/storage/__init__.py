"""Storage layout of the lake: snapshots, batches, partitions and versioned tables."""

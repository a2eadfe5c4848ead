"""Storage layer: scratch tables, published outputs and atomically committed tables."""

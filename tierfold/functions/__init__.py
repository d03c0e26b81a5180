"""Column expressions, and the array helpers that run inside Arrow-batched tasks."""

"""Storage for intermediate results and published job outputs."""

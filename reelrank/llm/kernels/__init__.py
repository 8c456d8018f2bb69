"""NumPy and Arrow kernels that tasks run on one bounded slice of a corpus at a time."""

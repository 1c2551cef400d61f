"""NumPy and Arrow kernels that tasks run on bounded-size batches of a partition."""

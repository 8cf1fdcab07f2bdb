"""NumPy kernels that the corpus operators run on a single Arrow batch or a bounded sample."""

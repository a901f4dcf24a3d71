"""NumPy kernels that run inside Spark tasks, for computations built-in functions can't express."""

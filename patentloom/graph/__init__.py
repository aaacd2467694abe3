"""The citation graph and the algorithms that run on it."""

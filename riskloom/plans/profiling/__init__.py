"""Data profiling and validation of input tables."""

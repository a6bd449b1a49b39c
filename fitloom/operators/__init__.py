"""Generic DataFrame operations for profiling, preprocessing and evaluation."""

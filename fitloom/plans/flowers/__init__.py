"""The flower study: measurement profiling and species classification."""

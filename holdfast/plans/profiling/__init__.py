"""Feature exploration and profiling."""

"""Graph analysis of the fleet's cross-connects and fibers."""

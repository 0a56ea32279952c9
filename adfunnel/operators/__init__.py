"""DataFrame -> DataFrame transforms of the tracking pipeline."""

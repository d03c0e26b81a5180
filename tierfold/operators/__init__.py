"""DataFrame operators used to build the jobs."""

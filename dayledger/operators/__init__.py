"""DataFrame -> DataFrame steps of the jobs."""

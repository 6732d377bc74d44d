"""DataFrame -> DataFrame steps of the profiling jobs and their reports."""

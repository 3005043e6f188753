"""DataFrame -> DataFrame steps over flight records."""

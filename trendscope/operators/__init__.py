"""DataFrame-to-DataFrame steps of the scoring jobs and reports."""

"""DataFrame-to-DataFrame steps of the pipeline and its reports."""

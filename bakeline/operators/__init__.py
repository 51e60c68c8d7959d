"""DataFrame-to-DataFrame steps of the service."""

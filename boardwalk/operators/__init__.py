"""DataFrame-to-DataFrame operators of the discovery, collection and scoring jobs."""

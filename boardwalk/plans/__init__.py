"""End-to-end jobs: discovery, collection, scoring and the full cycle."""

"""DataFrame operators of the catalogue jobs."""

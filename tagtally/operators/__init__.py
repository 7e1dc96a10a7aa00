"""DataFrame transforms used to build the queries and streaming jobs."""

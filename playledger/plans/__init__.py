"""Pipeline orchestration: the lazy table graph, the full build and the incremental refresh."""

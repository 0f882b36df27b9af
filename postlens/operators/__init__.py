"""DataFrame transformations: profiling, filtering, deduplication, features and metrics."""

"""Query plan utilities that keep partitions balanced at any scale: checkpoints, skew-safe lookups and row numbering."""

"""Batch jobs that read a corpus and publish their results to an output store."""

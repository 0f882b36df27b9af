"""Profile, clean, deduplicate and classify short social-media posts on Apache Spark."""

__version__ = "0.1.0"

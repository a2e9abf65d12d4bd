"""End-to-end batch pipelines and table management."""

"""End-to-end batch jobs and report entry points."""

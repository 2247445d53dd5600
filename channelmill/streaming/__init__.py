"""Structured Streaming jobs. None drops late data, and each resumes from its checkpoint."""

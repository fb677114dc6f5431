"""Structured Streaming jobs that process trips as they arrive. Each job resumes from its checkpoint."""

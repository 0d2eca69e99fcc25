"""Structured Streaming jobs for incoming trips. Each job resumes from its checkpoint on restart."""

"""Structured Streaming jobs. Each tracks its progress in a checkpoint folder and resumes from it."""

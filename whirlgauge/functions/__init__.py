"""Stateless column functions that behave the same in batch and streaming queries."""

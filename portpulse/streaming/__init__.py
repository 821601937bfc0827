"""Structured Streaming versions of the interval analytics and the loads."""

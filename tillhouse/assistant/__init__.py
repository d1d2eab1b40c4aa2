"""Briefings, conversations and SQL generation using a caller-supplied text generation service."""

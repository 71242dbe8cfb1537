"""Helpers for building Spark plans: transformations, checkpointing, join strategies and session settings."""

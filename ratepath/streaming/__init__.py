"""Streaming of ratepath."""

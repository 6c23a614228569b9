"""Operators of ratepath."""

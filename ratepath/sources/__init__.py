"""Sources of ratepath."""

"""Functions of ratepath."""

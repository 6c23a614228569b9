"""Plans of ratepath."""

"""Column expressions shared across the package."""

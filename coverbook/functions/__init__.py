"""Column expressions. Column arguments accept either a ``Column`` or a column name."""

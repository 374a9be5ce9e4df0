"""Column expressions and executor-side helpers."""

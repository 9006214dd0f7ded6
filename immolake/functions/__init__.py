"""Column expressions and the per-page HTML pass."""

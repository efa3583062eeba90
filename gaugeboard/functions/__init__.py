"""Column expressions for numbers, text, timestamps and mergeable signal statistics."""

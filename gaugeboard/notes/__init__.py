"""Word statistics for the free-text note topics."""

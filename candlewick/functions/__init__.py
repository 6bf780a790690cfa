"""candlewick.functions."""

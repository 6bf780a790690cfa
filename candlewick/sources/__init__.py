"""candlewick.sources."""

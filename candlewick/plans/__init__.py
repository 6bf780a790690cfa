"""candlewick.plans."""

"""candlewick.operators."""

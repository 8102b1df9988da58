"""Column-level building blocks: strict JSON and CSV reading, message codec."""

"""Writing table versions, staged intermediates and report partitions."""

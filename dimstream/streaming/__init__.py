"""Structured Streaming: message sources, exactly-once ingestion into
date-partitioned Parquet, running counts, watermark dedup and landing files
consumed once."""

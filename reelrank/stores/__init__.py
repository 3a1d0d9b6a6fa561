"""State persisted across runs: ingested batches, current ratings, statistics and models."""

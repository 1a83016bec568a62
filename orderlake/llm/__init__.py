"""Preparing text for model training: deduplication, language, tokens, sharding, mixing and packing as Spark jobs."""

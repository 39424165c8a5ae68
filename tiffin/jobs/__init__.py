"""Ready-to-run jobs of (spark, raw_root) returning DataFrames, one per query."""

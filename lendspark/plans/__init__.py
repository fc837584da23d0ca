"""Multi-step jobs over a lending book, each taking (spark, base_dir)."""

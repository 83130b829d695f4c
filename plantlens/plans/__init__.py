"""Multi-step jobs and the per-report jobs of (spark, data_dir)."""

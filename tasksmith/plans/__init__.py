"""Entry points taking (spark, root), one per job."""

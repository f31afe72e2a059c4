"""Runnable queries and jobs, each a function of (spark, data folder)."""

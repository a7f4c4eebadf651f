"""Composed jobs: cleaning pipelines and runnable (spark, data_dir) entry points."""

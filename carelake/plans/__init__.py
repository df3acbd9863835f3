"""Whole jobs: each reads a source folder and returns (and where stated, writes) a table.

Every job takes ``(spark, source_dir)`` plus keyword parameters with documented
defaults, so a scheduler can call it directly.
"""

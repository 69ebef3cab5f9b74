"""Operators that prepare text for training language models: cleaning, deduplication, mixing, tokens.

Nothing else in the library imports this package. ``jobs`` has one (spark, folder) function per job.
"""

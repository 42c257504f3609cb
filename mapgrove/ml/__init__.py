"""Boosted-tree training, scoring, tuning and evaluation."""

"""Preparing text corpora for model training, at cluster scale."""

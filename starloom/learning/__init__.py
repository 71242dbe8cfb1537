"""Supervised classifiers trained on manually labeled data."""

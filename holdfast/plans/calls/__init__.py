"""Sentiment of support calls."""

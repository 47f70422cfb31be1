"""Clustering, fair clustering, frequency and sketch operators."""

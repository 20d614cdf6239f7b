"""Spark ML models trained on titles, news and rankings."""

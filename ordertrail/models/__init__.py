"""Spark ML jobs trained on order features from the fact table."""

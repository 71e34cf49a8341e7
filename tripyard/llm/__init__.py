"""Operators for preparing training data for language models from web-scale text."""

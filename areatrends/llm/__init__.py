"""Operators for preparing text and vectors to train language models."""

"""Operators that prepare large text, chat, vector and web-archive tables for model training."""

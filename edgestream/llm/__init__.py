"""Preparing training text for language models: quality, privacy, duplicates, leaks, tokens, archives."""

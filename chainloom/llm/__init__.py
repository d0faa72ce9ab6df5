"""Text preprocessing for LLM training: extraction, filtering, deduplication and output.

This package depends on the library's shared utilities; nothing else in the library imports it.
"""

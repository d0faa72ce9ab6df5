"""Idempotent loads from a node or from landed logs into the store."""

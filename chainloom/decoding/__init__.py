"""Decoding of hex-encoded logs and block header responses into validated, typed rows."""

"""Readers of broker records and of the supplied side tables."""

"""Readers for the batch sources, each reporting whether it loaded."""

__all__ = []

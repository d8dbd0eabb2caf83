"""Batch and streaming readers with fixed schemas."""

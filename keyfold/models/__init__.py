"""Lightweight statistical models for operating keyed tables."""

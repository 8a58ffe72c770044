"""Shared expressions, default parameters and exact ranking."""

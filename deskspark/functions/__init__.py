"""Shared column expressions, skew-safe ranking and change-log helpers."""

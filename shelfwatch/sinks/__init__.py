"""Idempotent writers that can be interrupted and rerun without losing or duplicating rows."""

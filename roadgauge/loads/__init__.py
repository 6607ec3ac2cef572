"""Batch loads into the warehouse and exports from it."""

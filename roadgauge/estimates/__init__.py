"""Sketches and samples for fast approximate queries with known error."""

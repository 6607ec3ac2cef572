"""Logical plans shared by jobs: valid counts, observations, matching and the star schema."""

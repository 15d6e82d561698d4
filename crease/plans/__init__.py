"""Analyses over the cricket tables, each a pure DataFrame-to-DataFrame plan."""

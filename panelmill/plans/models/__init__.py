"""Models that score and segment members."""

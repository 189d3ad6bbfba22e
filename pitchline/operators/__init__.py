"""operators of pitchline."""

"""sources of pitchline."""

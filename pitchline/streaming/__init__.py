"""streaming of pitchline."""

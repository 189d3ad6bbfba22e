"""functions of pitchline."""

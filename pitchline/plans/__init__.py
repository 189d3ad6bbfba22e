"""plans of pitchline."""

"""Customer target lists for campaigns."""

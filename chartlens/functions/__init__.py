"""chartlens functions."""

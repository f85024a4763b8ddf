"""chartlens sources."""

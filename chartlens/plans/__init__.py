"""chartlens plans."""

"""chartlens streaming."""

"""chartlens operators."""

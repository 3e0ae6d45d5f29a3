"""Models for forecast correction and for clustering sectors and indices."""

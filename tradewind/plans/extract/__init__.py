"""Extraction from the weather service: the city catalog, the sweep job and lookup reports."""

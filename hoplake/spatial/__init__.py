"""Geospatial jobs on listing coordinates. Searches are exact and scale near-linearly even in dense areas."""

"""Geospatial complaint analysis. Every spatial join is an equi-join on grid cells refined by an exact predicate."""

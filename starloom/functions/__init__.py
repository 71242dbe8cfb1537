"""Spark SQL expression builders for numbers, paths, spherical geometry, sky grids, projections and magnitudes."""

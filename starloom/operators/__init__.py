"""Distributed operators: spatial joins, connected components, medians and sigma clipping."""

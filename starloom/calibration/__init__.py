"""Calibration of detections: cross-matching, astrometry, photometry and the published catalogue."""

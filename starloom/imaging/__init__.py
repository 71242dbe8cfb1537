"""Image processing and source extraction: background estimation, segmentation, shapes, photometry and stacking."""

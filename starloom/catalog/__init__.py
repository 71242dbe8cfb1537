"""Star catalogue storage layout, sky region searches and statistics."""

"""Revenue and paid periods derived from subscription terms."""

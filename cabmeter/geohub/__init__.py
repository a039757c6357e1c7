"""Grid density clustering of trip end points into geohubs."""

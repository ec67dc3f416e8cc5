"""Small column helpers built from Spark expressions: day arithmetic, labels, bands."""

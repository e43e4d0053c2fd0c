"""Batch and streaming airline on-time analytics on Apache Spark: cleaning, delay rankings and itineraries."""

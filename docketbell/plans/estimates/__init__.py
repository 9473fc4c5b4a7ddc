"""Sketches, frequent values and samples for planning and spot checks."""

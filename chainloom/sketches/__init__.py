"""Approximate aggregations using bounded-size sketches, for when exact counts are expensive."""

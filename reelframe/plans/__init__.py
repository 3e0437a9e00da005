"""Ratings-domain jobs composed from the generic operators."""

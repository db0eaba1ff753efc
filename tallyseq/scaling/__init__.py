"""Exact joins, running totals, medians and graph operations that tolerate heavy key skew."""

"""Joins, window functions and graph algorithms that stay parallel under data skew."""

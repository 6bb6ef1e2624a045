"""Reusable, domain-agnostic DataFrame transformations that tolerate skewed keys."""

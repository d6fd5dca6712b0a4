"""Scalar predicates and the code labels they compare against."""

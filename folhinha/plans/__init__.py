"""Query plan utilities for skew handling and fault tolerance at any scale."""

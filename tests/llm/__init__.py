"""Tests for the text operators, using brute-force reference implementations, round trips or held-out labels."""

"""Test suite for playmart."""

"""Tests for the mastwatch library."""

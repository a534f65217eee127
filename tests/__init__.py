"""Tests for the tripweave library."""

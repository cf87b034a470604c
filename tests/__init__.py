"""Tests for the bounceback library."""

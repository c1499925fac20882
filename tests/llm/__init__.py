"""Tests for the text operators. All texts, pages and vectors built here are synthetic."""

"""Composable DataFrame transformations used by jobs, streams and queries."""

"""Readers for landing tables and raw downloads, and storage for output tables."""

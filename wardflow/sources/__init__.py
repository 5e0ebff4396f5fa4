"""Readers of the input tables and raw CSV exports, and versioned writers of outputs."""

"""Supervised models used to validate the manually defined risk rules."""

"""Whole jobs: each function takes a session and an input folder and returns a DataFrame."""

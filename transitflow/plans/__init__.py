"""Whole jobs: each ``run_*`` function takes a session and the folder of raw tables."""

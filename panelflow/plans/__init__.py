"""Composed datasets and jobs: the clean panel, its metrics, summaries, profiles and report runs."""

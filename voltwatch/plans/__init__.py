"""Composed jobs: the study run and the named reports."""

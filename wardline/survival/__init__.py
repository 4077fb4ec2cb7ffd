"""Survival curves and statistical tests.

Patient records are aggregated once into an event table with one row per group and follow-up day. All
downstream computations use that table, so their cost does not grow with the number of patients.
"""

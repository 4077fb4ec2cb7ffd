"""Regression models.

Spark evaluates each likelihood and its derivatives over the full population. The driver only
solves a linear system with one equation per term.
"""

"""Logical plans: staging cleaners, analytic views, analyses, statistics and checks."""

"""Reusable DataFrame transformations.

``joins``, ``running`` and ``timeline`` provide generic skew handling, so that no single task processes
a hot key or very large group. The other modules apply these techniques to cohorts and predictions.
"""

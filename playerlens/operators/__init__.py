"""Metrics as lazy DataFrame functions, grouped by subject.

Inputs are the raw tables; each metric applies the shared cleaning rules of
``cleaning`` itself, so any metric can be run on freshly landed data.
"""

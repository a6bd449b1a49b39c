"""End-to-end studies that profile any table, or compare three classifiers or regressors on it.

A study persists every stage to an output folder, and a rerun resumes from the completed stages.
"""

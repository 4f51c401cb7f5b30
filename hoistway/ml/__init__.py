"""Data splitting, feature scaling, and classifier training and evaluation.

Features are stored in a single numeric array column, and the estimators are `pyspark.ml` stages.
"""

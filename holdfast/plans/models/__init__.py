"""Attrition model training and evaluation."""

"""Churn reconciliation and cohort reports."""

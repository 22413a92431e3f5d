"""Attrition scoring and contact account selection for outreach."""

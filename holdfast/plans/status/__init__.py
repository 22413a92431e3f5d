"""Customer attrition status and type."""

"""Spark jobs for customer attrition analytics in a fuel-card business."""

from holdfast.periods import Calendar, MonthSpan
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

__all__ = ["Calendar", "MonthSpan", "Sources", "Warehouse"]

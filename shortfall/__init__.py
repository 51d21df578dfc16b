"""Production planning on Spark: compute the net requirements of each production line."""

from shortfall.plans.production import ProductionPlan
from shortfall.session import build_session
from shortfall.sources.tables import Tables

__all__ = ["ProductionPlan", "Tables", "build_session"]

"""A PySpark warehouse and analytics engine for origin-destination trips."""

from tripflow.plans.refresh import refresh
from tripflow.session import build_session
from tripflow.warehouse import Run, Step, Warehouse

__all__ = ["Run", "Step", "Warehouse", "build_session", "refresh"]

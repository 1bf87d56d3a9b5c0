"""Storage for the bronze, silver, gold and audit tables, and the run log of the jobs that write them."""

from tripflow.warehouse.run_log import Run, Step
from tripflow.warehouse.store import Warehouse

__all__ = ["Run", "Step", "Warehouse"]

"""Record the steps of a job in the audit log.

Each step is logged as `processing` before it starts and logged again when it ends, so interrupted
steps remain visible.
"""

import itertools
import logging
import time
import uuid
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.times import timestamp_literal, utc_now
from tripflow.operators.steps import FAIL, PROCESSING, SUCCESS
from tripflow.warehouse.schemas import LOG_EVENTS
from tripflow.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

# The number of rows written on success, or the exception raised on failure.
Outcome = int | Exception


class StepFailedError(RuntimeError):
    """Raised when a required step fails."""


@dataclass(frozen=True)
class Step:
    """One row of the audit log. Timestamps are wall-clock UTC, independent of the run's `clock`."""

    run_id: int
    table_name: str
    source_file: str | None
    log_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    execution_start: datetime = field(default_factory=utc_now)
    execution_end: datetime | None = None
    status: str = PROCESSING
    records_inserted: int = 0
    error_message: str | None = None

    def ended(self, outcome: Outcome) -> Self:
        if isinstance(outcome, Exception):
            message = f"{type(outcome).__name__}: {outcome}"
            return replace(
                self, execution_end=utc_now(), status=FAIL, error_message=message
            )
        return replace(
            self, execution_end=utc_now(), status=SUCCESS, records_inserted=outcome
        )

    def failed_with(self, error_type: type[Exception]) -> bool:
        return self.status == FAIL and self.error_message.startswith(
            f"{error_type.__name__}: "
        )


class Run:
    """One execution of a job against a warehouse. Every row it writes is timestamped with its `clock`."""

    def __init__(self, warehouse: Warehouse, clock: datetime | None = None):
        self.warehouse = warehouse
        self.clock = clock or utc_now()
        self.run_id = time.time_ns()
        self._event_ids = itertools.count(self.run_id)
        self._log = warehouse.table(LOG_EVENTS)

    def stamps(self, layer: str) -> dict[str, Column]:
        """Return the audit columns for new rows. Each table keeps only those in its schema."""
        now = timestamp_literal(self.clock)
        return {"inserted_at": now, "last_updated": now, "layer": F.lit(layer)}

    def open(self, targets: Iterable[tuple[str, str | None]]) -> list[Step]:
        """Log the start of one step for each `(table_name, source)` pair."""
        return self._record(
            [Step(self.run_id, table_name, source) for table_name, source in targets]
        )

    def close(self, steps: Iterable[Step], outcomes: Iterable[Outcome]) -> list[Step]:
        return self._record(
            [step.ended(outcome) for step, outcome in zip(steps, outcomes, strict=True)]
        )

    def step(
        self, table_name: str, source: str | None, work: Callable[[], int]
    ) -> Step:
        """Run `work` as a logged step. A failure is recorded and returned, so later steps can still run."""
        started_steps = self.open([(table_name, source)])
        return self.close(started_steps, [attempt(work)])[0]

    def _record(self, steps: list[Step]) -> list[Step]:
        self._log.append_records(
            [{"event_id": next(self._event_ids), **asdict(step)} for step in steps]
        )
        for step in steps:
            logger.info(
                "%s from %s: %s",
                step.table_name,
                step.source_file,
                step.error_message or step.status,
            )
        return steps


def attempt[T](work: Callable[..., T], *arguments: object) -> T | Exception:
    """Call `work` and return its result, or the exception it raised."""
    try:
        return work(*arguments)
    except Exception as error:
        logger.debug("a piece of work failed", exc_info=True)
        return error


def run_with_failure_isolation[T: Hashable](
    items: Sequence[T], work: Callable[[Sequence[T]], dict[T, int]]
) -> dict[T, Outcome]:
    """Process all items as one batch. On failure, recursively bisect and retry in order to isolate the failing items."""
    if not items:
        return {}
    result = attempt(work, items)
    if not isinstance(result, Exception):
        return dict(result)
    if len(items) == 1:
        return {items[0]: result}
    midpoint = len(items) // 2
    return run_with_failure_isolation(
        items[:midpoint], work
    ) | run_with_failure_isolation(items[midpoint:], work)


def require_success(*steps: Step) -> None:
    for step in steps:
        if step.status != SUCCESS:
            raise StepFailedError(
                f"{step.table_name} from {step.source_file}: {step.error_message}"
            )

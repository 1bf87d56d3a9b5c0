"""Fault injection helpers for failing a job at a specific point."""

import itertools
from contextlib import AbstractContextManager
from unittest import mock


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the job's exception handlers."""


def crash_on_call(
    target: type, method: str, call_number: int = 1, error: type = SimulatedCrash
) -> AbstractContextManager:
    """Return a context manager that patches `method` to raise `error` in place of call `call_number` (1-based)."""
    original = getattr(target, method)
    call_counter = itertools.count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call_number:
            raise error("stopped by the test")
        return original(*args, **kwargs)

    return mock.patch.object(target, method, wrapper)

"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from panelmend.sources.files import SharedPath


class SimulatedInterrupt(Exception):
    """Raised to interrupt a job deliberately during a test."""


@contextmanager
def stop_before_publishing(ending: str) -> Iterator[None]:
    """Raise after the output whose path ends in ``ending`` is staged, before it is published."""
    original_staged = SharedPath.staged

    @contextmanager
    def stage_and_interrupt(path: SharedPath) -> Iterator[SharedPath]:
        with original_staged(path) as staging_path:
            yield staging_path
            if str(path).endswith(ending):
                raise SimulatedInterrupt(f"stopped before {ending}")

    with mock.patch.object(SharedPath, "staged", stage_and_interrupt):
        yield

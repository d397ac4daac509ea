"""Submitting independent Spark jobs together.

Jobs that write several independent outputs (the five marts, their CSV
exports, the per-table quality splits) submit them from driver threads, so
the scheduler can run small jobs side by side instead of leaving cores idle
between them. Each job is still an ordinary Spark job; a failure in any of
them is raised to the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(jobs: dict[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Run each callable (each submits Spark work) and return their results
    by name, in the order given."""
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}

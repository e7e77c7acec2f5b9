"""Running independent jobs side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target

T = TypeVar("T")

# So many jobs share the cores: enough to fill those that small or uneven stages leave idle.
AT_ONCE = 6


def side_by_side(steps: Iterable[Callable[[], T]], most: int = AT_ONCE) -> list[T]:
    """Run steps that don't need each other, each of which starts Spark jobs, at the same time.

    Returns their results in the given order; a step's error is raised here, and steps that
    have not begun by then are left out.
    """
    pool = ThreadPoolExecutor(most)
    try:
        return [done.result() for done in [pool.submit(inheritable_thread_target(step)) for step in steps]]
    finally:
        pool.shutdown(cancel_futures=True)

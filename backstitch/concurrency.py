"""Submit independent Spark jobs at the same time.

Spark schedules jobs submitted from different driver threads concurrently, so
independent writes (two snapshots, several run tables) share the cluster
instead of queueing one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_together(*actions: Callable[[], Any]) -> list[Any]:
    """Run the actions on their own threads and return their results in order.

    The first error raised by any action is raised again here, after every
    action has finished.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]

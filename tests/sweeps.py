"""Run the same check on many jobs. A job uses only one core on tiny tables, so several run concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_JOBS = 4


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` for the ``name`` parameter of each selected test that uses the calling fixture.

    Return the completed futures, keyed by name.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }

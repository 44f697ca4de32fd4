"""Run the cases of a slow test concurrently, since a query on small tables barely uses one core."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

_THREADS = 6


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` with the parameters of every selected test that uses the calling module-scoped fixture.

    Yields a function that takes the same parameters, waits for that case, and returns its result or raises its error.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [
        item.callspec.params
        for item in dependent_tests
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(_THREADS)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)

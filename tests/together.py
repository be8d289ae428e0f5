"""Running a module's cases several at a time, as small jobs mostly wait for planning."""

from concurrent.futures import ThreadPoolExecutor


def run_checks_concurrently(request, check):
    """Start `check` with each selected test's parameters, and yield a lookup of the futures."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(7)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())]
    pool.shutdown(cancel_futures=True)

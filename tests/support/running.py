"""Run small jobs concurrently, since planning a query uses only one core."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from tripweave.plans.catalog import all_jobs


def run_in_parallel(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run `func` on each case and return the completed futures by case. Errors are raised by `Future.result()`."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_jobs(spark, data_dir, names: Iterable[str]) -> dict[str, Future]:
    jobs = all_jobs()
    return run_in_parallel(
        lambda name: jobs[name](spark, str(data_dir)).toArrow(), names
    )

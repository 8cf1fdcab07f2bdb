"""Run a parametrised test's queries concurrently, since each is a sequence of small jobs that leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target


def run_selected(
    spark, request, test_fn: Callable, run_query: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_query(name)`` for each selected case of ``test_fn`` and return the completed futures by name.

    Calling ``result()`` on a future returns the query's result or re-raises its exception.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_fn
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in sorted(names, reverse=True)
        }

"""Calling a caller's codec or hosted model on a column, across the executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def call_per_value(
    value: Column,
    connect: Callable[[], Callable[[Any], Any]],
    returns: type,
    threads: int = 1,
) -> Column:
    """Call a function once per non-null value, giving ``struct<result, failure>``.

    ``connect`` runs at most once per task and returns the function, so that a client is shared by
    the task's calls. The function returns ``str`` or ``bytes``, as ``returns`` says, or ``None``.
    An error in a call is recorded on its row and not retried. An error in ``connect`` fails the
    job, since it says nothing about the row. ``threads`` calls are in flight per task.
    """
    result_type = {str: "string", bytes: "binary"}[returns]

    @pandas_udf(f"result {result_type}, failure string")
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = None

        def storable(answer: Any) -> Any:
            # Half a surrogate pair, as in a reply that was cut off, has no UTF-8 form.
            return (
                answer.encode(errors="replace").decode()
                if isinstance(answer, str)
                else answer
            )

        def attempt(argument: Any) -> tuple[Any, str | None]:
            if argument is None:
                return None, None
            try:
                result = function(argument)
                if result is not None and not isinstance(result, returns):
                    raise TypeError(
                        f"expected {returns.__name__}, got {type(result).__name__}"
                    )
            except Exception as error:
                return None, storable(f"{type(error).__name__}: {error}")
            return storable(result), None

        with ThreadPoolExecutor(threads) as pool:
            apply = pool.map if threads > 1 else map
            for arguments in batches:
                if function is None and arguments.notna().any():
                    function = connect()
                yield pd.DataFrame(
                    list(apply(attempt, arguments)), columns=["result", "failure"]
                )

    # Calls cost money, and Catalyst feels free to repeat what it believes to be deterministic.
    return call.asNondeterministic()(value)

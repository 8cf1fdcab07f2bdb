"""Record the physical plan of every DataFrame a job writes or collects, including intermediate results."""

from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    plans = []

    def with_plan_recording(action):
        def wrapper(df):
            plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    with ExitStack() as patches:
        patches.enter_context(
            patch.object(
                DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
            )
        )
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patches.enter_context(
                patch.object(
                    DataFrame, name, with_plan_recording(getattr(DataFrame, name))
                )
            )
        yield plans


@contextmanager
def recorded_writes():
    """Yield a list that captures every DataFrame written within the context."""
    written_dfs, get_writer = [], DataFrame.write.fget

    def record_write(df):
        written_dfs.append(df)
        return get_writer(df)

    with patch.object(DataFrame, "write", property(record_write)):
        yield written_dfs


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, list[int]]]:
    """Execute the DataFrame and return the row count and bytes per partition for each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            n_rows = int(str(node.getRuntimeStatistics().rowCount().get()))
            shuffles.append((n_rows, list(node.mapStats().get().bytesByPartitionId())))
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles

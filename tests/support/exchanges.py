"""Helpers for inspecting the shuffle and broadcast exchanges in a query's executed plan."""

from collections import namedtuple

from chainloom.workspace import stage

Exchange = namedtuple("Exchange", "is_broadcast columns rows")

_ROW_COUNT_METRICS = {
    "Exchange": "shuffleRecordsWritten",
    "BroadcastExchange": "numOutputRows",
}


def collect_exchanges(df):
    """Execute a query and return its exchanges, each with its schema as a string."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def record_staged_exchanges(monkeypatch, module, metric_name):
    """Patch `module.stage` to record the exchanges of each DataFrame staged with the given metric.

    Returns the list that the exchanges are appended to, one entry per DataFrame.
    """
    recorded = []

    def stage_spy(df, **metrics):
        if metric_name in metrics:
            recorded.append(collect_exchanges(df))
        return stage(df, **metrics)

    monkeypatch.setattr(module, "stage", stage_spy)
    return recorded


def _walk_plan(node):
    name = node.nodeName()
    if name in _ROW_COUNT_METRICS:
        row_count = node.metrics().apply(_ROW_COUNT_METRICS[name]).value()
        yield Exchange(
            name == "BroadcastExchange", node.schema().simpleString(), row_count
        )
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))

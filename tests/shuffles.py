"""What a plan shuffles."""

from pyspark.sql import DataFrame


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """The columns of each shuffle that is planned for `rows`."""

    def within(step) -> list[set[str]]:
        own = [set(step.schema().fieldNames())] if step.nodeName() == "Exchange" else []
        children = step.children()
        return sum((within(children.apply(n)) for n in range(children.size())), own)

    plan = rows._jdf.queryExecution().executedPlan()
    return within(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )

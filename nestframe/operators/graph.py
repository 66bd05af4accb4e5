"""Connected components of a bipartite graph, by minimum labels with hooking and jumping.

Members (students) and groups (courses) are the nodes; each membership row is
an edge. Every member starts with its own id as label. In each round

* a group takes the smallest label among its members and offers it to each of
  them and to the member that each of them has as its label (hooking),
* then every member takes the label of its label (jumping).

Distances to the smallest id shrink by a factor each round instead of by one
step, so a chain of a thousand members needs about ten rounds.

All rounds are grouped minimums (combined map-side, so a very large group
costs one partial minimum per task) and joins. Labels are written to the shared
work folder every round, which keeps the plan short and lets a lost executor's
work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.session import Steps


def connected_components(
    members: DataFrame, edges: DataFrame, member: str, group: str, max_rounds: int | None = None
) -> DataFrame:
    """``member, component_id``: the smallest member id of each member's component.

    Members without edges are their own component. ``max_rounds`` only guards
    against runaway jobs; when given and reached before convergence, an error
    is raised rather than a partial answer returned.
    """
    steps = Steps(members.sparkSession, "components")
    links = steps.write(edges.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct(), "links")
    labels = steps.write(members.select(F.col(member).alias("m")).distinct().withColumn("label", F.col("m")), "labels")
    rounds, total = 0, None
    while True:
        lowest = links.join(labels, "m").groupBy("g").agg(F.min("label").alias("offer"))
        offers = links.join(lowest, "g").groupBy("m").agg(F.min("offer").alias("offer"))
        offered = labels.join(offers, "m", "left")
        hooked = (
            offered.select("m", F.least("label", "offer").alias("label"))
            .unionByName(offered.filter("offer < label").select(F.col("label").alias("m"), F.col("offer").alias("label")))
            .groupBy("m")
            .agg(F.min("label").alias("label"))
        )
        above = hooked.select(F.col("m").alias("label"), F.col("label").alias("top"))
        labels = steps.write(hooked.join(above, "label").select("m", F.col("top").alias("label")), "labels")
        # Labels only ever fall, so an unchanged sum means that none has changed.
        before, total = total, labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels.select(F.col("m").alias(member), F.col("label").alias("component_id"))
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")

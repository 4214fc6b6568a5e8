"""Connected components of a bipartite device/account graph.

Labels propagate as minimum account ids: each round, an account takes the
smallest label among its devices, then the label of that label (pointer
jumping: labels are account ids, so a label's own label is known), and a
device the smallest label among its accounts. Jumping halves the remaining
distance along a chain each round, so the rounds grow with the logarithm of
the component's diameter, not the diameter. Every round is three joins and
two aggregations over the distinct edge list (a hot device contributes one
edge per account, not one per event). The label table is checkpointed to the shared checkpoint folder
every round, so lineage stays one round deep and a lost executor recomputes
one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(devices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every device with its component.

    ``devices``: device_id (all devices, with or without accounts);
    ``edges``: distinct (device_id, shopper_id) pairs.
    Returns device_id, person_id (smallest account id in the component, null
    when it has none) and component (a string key, unique per component).
    Labels only ever fall, so the rounds end; they stop when nothing changes.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)  # makes sure the reliable checkpoint folder is configured
    labels = edges.groupBy("device_id").agg(F.min("shopper_id").alias("label")).checkpoint()
    while True:
        account = edges.join(labels, "device_id").groupBy("shopper_id").agg(F.min("label").alias("label"))
        of_label = account.select(F.col("shopper_id").alias("label"), F.col("label").alias("__jump"))
        jumped = account.join(of_label, "label", "left").select(
            "shopper_id", F.least("label", F.coalesce("__jump", "label")).alias("label"))
        nxt = edges.join(jumped, "shopper_id").groupBy("device_id").agg(F.min("label").alias("label")).checkpoint()
        changed = (nxt.join(labels.withColumnRenamed("label", "old"), "device_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = nxt
        if changed == 0:
            break
    out = devices.join(labels, "device_id", "left")
    component = F.when(F.col("label").isNotNull(), F.concat(F.lit("p:"), F.col("label").cast("string"))) \
                 .otherwise(F.concat(F.lit("d:"), F.col("device_id")))
    return out.select("device_id", F.col("label").alias("person_id"), component.alias("component"))

"""Connected components of things that share links.

Every round each link offers its members the smallest label among them, and each member then
takes the label of its label, which halves long chains. A round is a few joins and partial
aggregates; its labels are written to the shared checkpoint folder, so lineage stays short and a
lost executor costs at most the current round. Rounds go on until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.session import run_folder


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(members: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that each node reaches.

    ``members`` has ``node`` and ``link``: nodes with a common link are connected.
    """
    folder = run_folder(members.sparkSession, "components")
    members = _stored(members.select("node", "link").distinct(), f"{folder}/members")
    labels = members.select("node").distinct().withColumn("label", F.col("node"))
    done = 0
    while True:
        smallest = members.join(labels, "node").groupBy("link").agg(F.min("label").alias("offered"))
        offers = members.join(smallest, "link").groupBy("node").agg(F.min("offered").alias("offered"))
        further = labels.select(F.col("node").alias("offered"), F.col("label").alias("further"))
        step = offers.join(further, "offered").join(labels, "node").select(
            "node",
            F.least("offered", "further").alias("label"),
            (F.least("offered", "further") != F.col("label")).alias("changed"),
        )
        labels = _stored(step, f"{folder}/labels-{done}")
        if labels.filter("changed").isEmpty():
            return labels.select("node", "label")
        labels, done = labels.select("node", "label"), done + 1

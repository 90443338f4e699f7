"""Connected components of a graph whose node ids are evenly spread hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import new_run_dir


def pass_few_rows(df: DataFrame) -> None:
    """Let Spark hand texts to Python in smaller batches: a row can be long, and each task
    holds a batch several times over."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a work table to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (columns ``a`` and ``b``).

    Each round every node moves to its smallest neighbour and on to where that one
    moves, and the graph is contracted. Ids are hashes, so a constant share of the
    nodes goes in each round and long chains settle in a logarithmic number of them.
    """
    edges = saved(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        onward = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
        moves = saved(step.join(onward, "to").select(F.col("a").alias("label"), F.col("next")), "moves")
        labels = saved(
            labels.join(moves, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "labels"
        )
        to_a, to_b = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        edges = saved(
            edges.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .filter("a <> b").distinct(),
            "edges",
        )
    return labels

"""Turn raw documents into packed training sequences.

``STAGES`` are run in order by ``run``. Each takes the documents that the stage before
it kept, which are written and read again in between, so a lost executor never costs
more than the stage at work. Every stage returns the columns of ``documents`` except for
the last, which returns one row for each training sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.components import saved
from adpulse.llm.contamination import without_contaminated
from adpulse.llm.near_duplicates import one_of_each
from adpulse.llm.packing import pack
from adpulse.llm.quality_model import GOOD_FROM, learn_quality, quality
from adpulse.llm.toxicity import TOXIC_FROM, learn_toxicity, toxicity
from adpulse.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality model rejects."""
    return docs.filter(quality(docs, learn_quality(docs)) >= GOOD_FROM)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove toxic documents; the model learns from those with a label."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity(docs, model) < TOXIC_FROM)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

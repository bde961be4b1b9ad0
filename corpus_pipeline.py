"""Prepares a document corpus for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)``: the documents that the stage before
it kept, and the folder of the other tables. All but the last return the columns
of ``docs``; the last one repeats or leaves out documents to reach the weights of
their sources.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/raw').write.parquet('/data/corpus')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.common import stored
from ledgerflow.llm.decontaminate import drop_contaminated
from ledgerflow.llm.exact_dedup import drop_copies
from ledgerflow.llm.jaccard_join import drop_similar
from ledgerflow.llm.language_id import drop_unidentified
from ledgerflow.llm.source_mix import mixed
from ledgerflow.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language; those without any letters go."""
    return drop_unidentified(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_similar(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed(docs)


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("source weights", source_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``. Each stage's result is written
    to the shared checkpoint folder, so that a failure repeats one stage at most."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

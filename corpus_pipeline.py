"""Clean a text corpus and tokenize it, one stage after another.

Stages: drop low-quality documents, keep one document of each near-duplicate
group, cut passages that earlier documents hold, drop documents with benchmark
text, encode the rest and decode it again.  Each stage takes ``(spark, docs, data_dir)``,
where ``docs`` is what the stage before it kept and ``data_dir`` holds the ``labels`` and
``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.bpe import tokenize_documents
from shopstream.llm.decontaminate import drop_contaminated
from shopstream.llm.quality import keep_good_documents
from shopstream.llm.simhash import keep_one_per_group
from shopstream.llm.substring import drop_repeated_passages
from shopstream.session import new_run_dir
from shopstream.sources.tables import read_table

STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_per_group),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences.

``run`` takes the table ``documents`` of a folder through all stages. Each stage gets what the one before
it kept; its result is written as Parquet under the shared checkpoint folder and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.llm import decontaminate, line_labels, packing, secrets, similarity
from hearth.session import materialize
from hearth.sources.tables import load


#: Benchmark items of fewer words occur by chance in ordinary texts.
LEAST_ITEM_WORDS = 5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are mostly boilerplate, too short, or full of repeats."""
    field = line_labels.train_field(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    return line_labels.keep_good(docs, field)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similarity.keep_one_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, load(spark, sf_dir, "benchmark"), LEAST_ITEM_WORDS)


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redact_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build training sequences that hold every document."""
    return packing.build_sequences(packing.text_tokens(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("secret scans", secret_redaction),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

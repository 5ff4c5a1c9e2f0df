"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the directory of the input tables. All stages but the last preserve every input
column, regardless of its name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.corpus import read_corpus
from chartlake.llm.exact_duplicates import drop_exact_duplicates
from chartlake.llm.mixing import mix_documents
from chartlake.llm.near_duplicates import drop_near_duplicates
from chartlake.llm.queries import build_packing_manifest, train_toxicity_model
from chartlake.llm.toxicity import drop_toxic
from chartlake.sources.scratch import temporary_steps


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.5 or more.

    The score depends only on the text. Null and empty texts are kept, and duplicate rows are
    either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text, then the smallest id.

    Null, empty and blank texts together collapse to a single row, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster; null ids sort last.

    Texts with no words together collapse to a single row, as do identical rows.
    """
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    A null source is treated as a separate source, and a null or empty text counts as one token.
    """
    return mix_documents(docs)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack every row's chunks into sequences; a repeated document is packed once per occurrence.

    A null or empty text produces one chunk containing only the end-of-text token.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("mixing", mixed_by_source),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_steps() as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs

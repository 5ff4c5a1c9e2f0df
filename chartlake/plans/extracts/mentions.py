"""Catalog term mentions in section narratives, and whether the document also codes each term."""

import string
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    explode_outer,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    transform,
    translate,
    trim,
    when,
)

from chartlake.documents.parse import visit_documents
from chartlake.functions.xml_walk import read_literal
from chartlake.sources.datasets import read_documents, read_table
from chartlake.sources.scratch import materialize_lookup, materialize, new_scratch_path
from chartlake.sources.table import overwrite_table


def extract_narratives(bronze: DataFrame) -> DataFrame:
    """Extract each parsable load's ``codes`` and the plain ``texts`` of sections at any depth."""
    extracted = visit_documents(
        bronze, _extract_texts_and_codes, "texts array<string>, codes array<string>"
    )
    return extracted.select(
        "load_id", transform("texts", _normalize_whitespace).alias("texts"), "codes"
    )


def _extract_texts_and_codes(root: Element) -> list[tuple]:
    texts = [" ".join(text.itertext()) for text in root.iterfind(".//section/text")]
    return [
        (
            texts,
            list(
                {read_literal(e, "@code") or "" for e in root.iterfind(".//*[@code]")}
            ),
        )
    ]


def find_term_mentions(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count ``narratives`` with a whole-word match per load and code, and flag if it is ``coded``.

    Each term's rarest word is the join key, so a narrative is searched only for candidate terms.
    """
    narratives = documents.select("load_id", "codes", explode("texts").alias("text"))
    lowercased = narratives.withColumn("text", _lower_ascii(col("text")))
    # Terms without any words use the empty string as their anchor, so add it to every narrative.
    anchors = explode(array_append(_distinct_words("text"), "")).alias("anchor")
    candidates = lowercased.select("*", anchors).join(
        materialize_lookup(_add_anchor_words(catalog)), "anchor"
    )
    is_mentioned = when(contains("text", "term"), rlike("text", "pattern"))
    return (
        candidates.filter(is_mentioned)
        .groupBy("load_id", "code")
        .agg(
            count("*").alias("narratives"),
            bool_or(array_contains("codes", col("code"))).alias("coded"),
        )
    )


def _add_anchor_words(catalog: DataFrame) -> DataFrame:
    term = _lower_ascii(_normalize_whitespace(col("display_name")))
    terms = catalog.withColumn("term", term).filter("kind != 'group' AND term != ''")
    term_words = terms.withColumn("word", explode_outer(_distinct_words("term")))
    word_frequency = struct(count("*").over(Window.partitionBy("word")), "word")
    escaped_term = regexp_replace("term", r"\p{Punct}", r"\\$0")
    return (
        term_words.withColumn("rarity", word_frequency)
        .groupBy("code", "term")
        .agg(
            coalesce(F.min("rarity")["word"], lit("")).alias("anchor"),
            concat(lit("(?<![a-z0-9])"), escaped_term, lit("(?![a-z0-9])")).alias(
                "pattern"
            ),
        )
    )


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"\s+", " "))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _distinct_words(column: str) -> Column:
    return array_distinct(regexp_extract_all(column, lit("[a-z0-9]+"), 0))


def narrative_term_mentions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all narratives as plain text and return their catalog term mentions, coded or not."""
    documents = materialize(extract_narratives(read_documents(spark, data_dir)))
    narratives = documents.select("load_id", explode("texts").alias("plain_text"))
    path = output or new_scratch_path(spark, "narratives")
    overwrite_table(
        narratives,
        path,
        "The plain text of every section's narrative",
        quality="silver",
    )
    return find_term_mentions(documents, read_table(spark, data_dir, "code_catalog"))

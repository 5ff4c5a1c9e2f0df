"""Training corpus word counts and the add-one smoothed unigram baseline for model evaluation.

A text is tokenized into ASCII-lowercased words followed by one end token. The most frequent words
are looked up map-side, so only rare words are joined and the join has no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, octet_length, when

from chartlake.llm.texts import (
    Words,
    make_list_array,
    slices,
    split_words,
    make_struct_array,
)
from chartlake.sources.scratch import materialize_with_metrics

WORD_STATS_SCHEMA = (
    "struct<words: long, known: long, log_counts: double, rare: array<string>>"
)


def lower_words(texts: pa.Array) -> Words:
    """Split texts into ASCII-lowercased words, the form used for counting."""
    return split_words(pc.ascii_lower(texts))


def tally(words: Words, counts: np.ndarray) -> pa.Array:
    """Aggregate word statistics per text, listing words whose given count is 0 as rare."""
    lengths = np.diff(words.offsets)
    rare_indices = np.flatnonzero((counts == 0).take(words.codes))
    rare_offsets = rare_indices.searchsorted(words.offsets)
    return make_struct_array(
        words=lengths.astype(np.int64),
        known=lengths - np.diff(rare_offsets),
        log_counts=words.sum(np.log10(counts + 1)),
        rare=make_list_array(
            words.distinct.take(words.codes[rare_indices]), rare_offsets
        ),
    )


@dataclass(frozen=True)
class WordCounts:
    """A materialized (``word``, ``count``) table and its totals, including the end token."""

    table: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, texts: DataFrame) -> "WordCounts":
        """Count words in the non-null ``text`` column. The empty string is the end token."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"word": [""], "count": [len(batch)]})
                for words in map(lower_words, slices(batch["text"])):
                    counts = np.bincount(words.codes)
                    yield pa.record_batch({"word": words.distinct, "count": counts})

        partial_counts = texts.select("text").mapInArrow(
            count_words, "word string, count long"
        )
        table, totals = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            ends=F.sum(when(col("word") == "", col("count"))),
            tokens=F.sum("count"),
            distinct=count("*"),
        )
        return cls(table, **{name: total or 0 for name, total in totals.items()})

    def most_frequent(self, limit: int) -> pa.RecordBatch:
        """Return up to ``limit`` of the most frequent words of 1 to 64 bytes, with their counts."""
        short_words = self.table.filter(octet_length("word").between(1, 64))
        top_words = short_words.orderBy(desc("count"), "word").limit(limit).toArrow()
        return pa.record_batch(
            {name: top_words[name].combine_chunks() for name in short_words.columns}
        )

    def scores(self, word_stats: DataFrame) -> DataFrame:
        """Compute the baseline score for each ``row`` from its ``tally`` struct.

        Returns ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per ``row``.
        The score is the sum over a text's tokens of log10((count + 1) / (tokens + distinct + 1)).
        """
        rare_words = word_stats.select("row", explode("tally.rare").alias("word")).join(
            self.table, "word"
        )
        rare_words = rare_words.select("row", lit(0), lit(1), F.log10(col("count") + 1))
        partial_stats = word_stats.select(
            "row", "tally.words", "tally.known", "tally.log_counts"
        ).union(rare_words)
        n_tokens = F.sum("words") + 1
        log_counts = F.sum("log_counts") + log10(self.ends + 1)
        return partial_stats.groupBy("row").agg(
            n_tokens.alias("n_tokens"),
            (F.sum("known") + min(self.ends, 1)).alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * log10(self.tokens + self.distinct + 1)).alias(
                "base_score"
            ),
        )

"""Text scoring with a causal self-attention model trained on the corpus itself.

Training runs for one epoch, split into phases. In each phase, tasks start from the same weights and
run gradient descent on their own partitions. Their weights are then averaged for the next phase.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from chartlake.llm.attention import Network, ForwardPass, ModelConfig, AdamTrainer
from chartlake.llm.corpus import get_shuffle_partitions, text_or_empty
from chartlake.llm.texts import (
    make_sliced_udf,
    make_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    get_byte_buffers,
    slices,
    make_struct_array,
)
from chartlake.llm.word_counts import WORD_STATS_SCHEMA, WordCounts, lower_words, tally
from chartlake.sources.scratch import materialize

# Pre-tokenisation: BPE merges apply within up to 64 characters of a word, plus its leading space.
WORD_PATTERN = " ?[^ ]{1,64}"
# Weights are quantised to integer multiples of this, so their average is independent of sum order.
WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters."""

    # Learning rate of each phase; the training texts are split evenly across the phases.
    rates: tuple[float, ...] = (0.04, 0.02, 0.01, 0.004)
    step_windows: int = 256
    # Target subwords per task in a phase; the task count is capped at the shuffle partition count.
    task_subwords: int = 4_000_000
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Network weights, plus each subword id's symbol and its log probability given that symbol.

    The most frequent subwords get their own symbols. The rest are bucketed into the last symbol group,
    with word-initial subwords kept separate, and split a symbol's probability by their counts.
    """

    shape: ModelConfig
    weights: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        config: ModelConfig,
        seed: int,
    ) -> "SubwordModel":
        ranks = np.argsort(-counts, kind="stable").argsort()
        cutoff = config.symbols - config.groups
        symbols = np.where(
            ranks < cutoff, ranks, cutoff + (2 * ranks + is_word_start) % config.groups
        )
        smoothed = counts + 0.05
        totals = np.bincount(symbols, smoothed, config.symbols)
        weights = Network.initial(config, totals / totals.sum(), seed).flat
        return cls(
            config,
            weights,
            symbols.astype(np.uint16),
            np.log(smoothed / totals[symbols]),
        )

    def windows(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _unpack_token_ids(packed_ids)
        return self.shape.windows(self.symbols[ids], offsets)

    def log10_probabilities(
        self, packed_ids: pa.Array, batch_size: int = 512
    ) -> pa.Array:
        """Return the log10 probability of each text, given as packed subword ids ending in EOS."""
        (ids, offsets), (windows, text_indices) = _unpack_token_ids(
            packed_ids
        ), self.windows(packed_ids)
        network = Network(self.shape, self.weights)
        outputs = (
            ForwardPass(network, batch).log_probabilities()
            for batch in _steps(windows, batch_size)
        )
        symbol_log_probs = np.bincount(
            text_indices, np.concatenate([out.sum(axis=1) for out in outputs])
        )
        conditional_log_probs = np.add.reduceat(self.log_shares[ids], offsets[:-1])
        return pa.array((symbol_log_probs + conditional_log_probs) / np.log(10))


def score_documents(
    documents_df: DataFrame,
    held_out: Column,
    ranks_path: str,
    config: ModelConfig = ModelConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
    frequent_words: int = 400_000,
) -> DataFrame:
    """Train on all rows that are not ``held_out`` and return every row's log10 probability.

    ``score`` covers the text's lower-cased words and an end-of-sequence (EOS) token, encoded as
    ``n_subwords`` ids with the BPE ranks at ``ranks_path``. The output also has ``doc_id``,
    ``held_out`` and the word-count baseline from ``WordCounts.scores``. ``frequent_words`` caps the
    number of word counts broadcast and does not affect results.

    Null or empty text is encoded as EOS alone, and long texts are not truncated. Rows where
    ``held_out`` is null are used for training. Null ids and duplicate rows get no special handling,
    and identical texts score the same up to rounding. With no training rows, subword probabilities
    are roughly uniform. Extra columns are ignored, and empty input produces empty output.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    word_counts = WordCounts.of(texts_df.filter("NOT held_out"))
    vocab_bc = spark.sparkContext.broadcast(_read_vocabulary(ranks_path))
    top_words_bc = spark.sparkContext.broadcast(
        word_counts.most_frequent(frequent_words)
    )
    get_encoder = cache_per_worker(
        spark, lambda: _TextEncoder(vocab_bc.value, top_words_bc.value)
    )
    encode_udf = make_sliced_udf(
        lambda batch: get_encoder().read(batch),
        f"tally {WORD_STATS_SCHEMA}, ids binary",
    )
    encoded_col = encode_udf("text").alias("found")
    encoded_df = materialize(
        texts_df.select(
            "doc_id", "held_out", xxhash64("doc_id", "text").alias("lot"), encoded_col
        )
        .select("doc_id", "held_out", "lot", "found.*")
        .withColumn("row", monotonically_increasing_id())
    )
    model = train_model(
        encoded_df.filter("NOT held_out"), vocab_bc.value, config, schedule
    )
    scored_df = encoded_df.select(
        "row",
        "doc_id",
        "held_out",
        make_sliced_udf(model.log10_probabilities, "double", 2**21)("ids").alias(
            "score"
        ),
        expr("length(ids) DIV 2").alias("n_subwords"),
    )
    baseline_df = word_counts.scores(encoded_df)
    columns = ["doc_id", "held_out", *baseline_df.columns[1:], "score", "n_subwords"]
    return scored_df.join(baseline_df, "row").select(*columns)


def train_model(
    encoded_df: DataFrame,
    vocab: list[bytes],
    config: ModelConfig,
    schedule: TrainingSchedule,
) -> SubwordModel:
    """Fit a model to the ``ids`` column. The ``lot`` hash sets each row's phase, partition and order."""
    counts = _count_subwords(encoded_df, len(vocab) + 1)
    is_word_start = np.array([token.startswith(b" ") for token in vocab] + [True])
    model = SubwordModel.untrained(counts, is_word_start, config, schedule.seed)
    num_phases = len(schedule.rates)
    target_partitions = int(counts.sum()) // num_phases // schedule.task_subwords + 1
    num_partitions = min(target_partitions, get_shuffle_partitions(encoded_df))
    partition_id = pmod(xxhash64("lot"), lit(num_partitions)).cast("int")
    for phase, rate in enumerate(schedule.rates):
        phase_df = encoded_df.select("lot", "ids").filter(
            pmod("lot", lit(num_phases)) == phase
        )
        weights_df = (
            phase_df.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("lot")
            .mapInArrow(
                _make_training_step(model, rate, schedule), "place long, weight long"
            )
        )
        mean_weight = (
            (F.sum("weight") / count("*") * WEIGHT_UNIT).cast("float").alias("weight")
        )
        averaged = (
            weights_df.groupBy("place").agg(mean_weight).toArrow().sort_by("place")
        )
        if averaged.num_rows:
            model = replace(model, weights=averaged["weight"].to_numpy())
    return model


def _make_training_step(
    model: SubwordModel, rate: float, schedule: TrainingSchedule
) -> Callable:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = None
        rng = np.random.default_rng(schedule.seed)
        for batch in batches:
            trainer = trainer or AdamTrainer(model.shape, model.weights, rate)
            for packed_ids in slices(batch["ids"]):
                windows, _ = model.windows(packed_ids)
                for indices in _steps(
                    rng.permutation(len(windows)), schedule.step_windows
                ):
                    trainer.step(windows[indices])
        if trainer:
            weights = np.rint(trainer.network.flat / WEIGHT_UNIT).astype(np.int64)
            yield pa.record_batch({"place": np.arange(len(weights)), "weight": weights})

    return train_partition


def _count_subwords(encoded_df: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for packed_ids in slices(batch["ids"], 2**20):
                counts += np.bincount(
                    _unpack_token_ids(packed_ids)[0], minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), vocab_size)


def _read_vocabulary(ranks_path: str) -> list[bytes]:
    """Read the tokens of a ``tiktoken`` rank file as byte strings, sorted by rank."""
    lines = [
        line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
    ]
    if len(lines) >= 2**16:
        raise ValueError(
            f"the ids of {ranks_path} and an end id do not fit in two bytes"
        )
    return [
        b64decode(token) for token, _ in sorted(lines, key=lambda line: int(line[1]))
    ]


class _TextEncoder:
    """Computes each text's word statistics and subword ids, caching the ids of frequent words."""

    def __init__(self, vocab: list[bytes], top_words: pa.RecordBatch):
        ranks = {token: rank for rank, token in enumerate(vocab)}
        self._encoding = tiktoken.Encoding(
            "words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.array([len(token) for token in vocab])
        self._frequent, self._frequent_ids = top_words, self._encode(top_words["word"])

    def read(self, texts: pa.Array) -> pa.Array:
        words = lower_words(texts)
        indices = pc.index_in(words.distinct, self._frequent["word"])
        counts = self._frequent["count"].take(indices).fill_null(0)
        is_rare = indices.is_null()
        rare_ids = self._encode(words.distinct.filter(is_rare))
        ids = pc.replace_with_mask(self._frequent_ids.take(indices), is_rare, rare_ids)
        eos_bytes = np.uint16(len(self._lengths)).tobytes()
        return make_struct_array(
            tally=tally(words, counts.to_numpy()), ids=words.join(ids, eos_bytes)
        )

    def _encode(self, words: pa.Array) -> pa.Array:
        """Tokenise all words in one call, then recover word boundaries from the subword lengths."""
        data, offsets = get_byte_buffers(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        )
        ids = self._encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        token_offsets = lengths_to_offsets(self._lengths[ids]).searchsorted(offsets)
        return make_binary_array(
            ids.astype(np.uint16).view(np.uint8), 2 * token_offsets
        )


def _unpack_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_byte_buffers(packed_ids)
    return data.view(np.uint16), offsets // 2


def _steps(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )

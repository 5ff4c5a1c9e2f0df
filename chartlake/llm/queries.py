"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from chartlake.llm.corpus import in_fold, read_corpus, text_or_empty
from chartlake.llm.exact_duplicates import group_exact_duplicates
from chartlake.llm.language_model import score_documents
from chartlake.llm.mixing import build_mix_schedule
from chartlake.llm.near_duplicates import cluster_near_duplicates
from chartlake.llm.neighbours import build_index
from chartlake.llm.packing import tokenize_and_split, pack_pieces
from chartlake.llm.segments import resolve_tokenizer_path
from chartlake.llm.sharding import assign_shards
from chartlake.llm.token_counts import count_tokens
from chartlake.llm.toxicity import ToxicityModel, score_toxicity, train_classifier

CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 0
NUM_SHARDS = 8
NUM_NEIGHBOURS = 10
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into as few training sequences as possible."""
    return build_packing_manifest(read_corpus(spark, data_dir))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with its token ids replaced by a checksum."""
    pieces = tokenize_and_split(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        CONTEXT_TOKENS,
        EOS_TOKEN_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, and mark the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus(spark, data_dir)).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many tokens as the corpus contains, using smoothed source weights."""
    return build_mix_schedule(read_corpus(spark, data_dir)).drop("key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a fifth of the labels held out for evaluation."""
    documents = read_corpus(spark, data_dir)
    return score_toxicity(documents, train_toxicity_model(documents, data_dir)).select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train_classifier(documents, labels.filter(~_is_label_held_out()))


def _is_label_held_out() -> Column:
    return in_fold(0, folds=5)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the ten nearest neighbours of each id divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = build_index(embeddings, k=NUM_NEIGHBOURS)
    return index.search(embeddings.filter(col("vec_id") % 100 == 0), NUM_NEIGHBOURS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep per group."""
    documents = read_corpus(spark, data_dir)
    groups_df = group_exact_duplicates(
        documents, label=lambda text: sha256(text).hexdigest()
    )
    return groups_df.drop("key").withColumnRenamed("label", "text_sha256")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with balanced row counts, stratified by source."""
    manifest_df = read_corpus(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(manifest_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six of seven folds."""
    documents = read_corpus(spark, data_dir)
    return score_documents(
        documents, in_fold(2, folds=7), resolve_tokenizer_path(SCORING_TOKENIZER)
    )


JOBS = (
    token_counts,
    packed_sequences,
    near_duplicates,
    source_mix,
    toxicity_scores,
    nearest_neighbours,
    exact_duplicates,
    stratified_shards,
    language_model_scores,
)

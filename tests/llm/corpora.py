"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that the operators use internally.
CLASHING_COLUMNS = """key row copies had gets score kept label node bucket count before total shard slot
    _stretch _place n_tokens size weight lot item length piece ids held_out toxic spans""".split()

# Texts built from characters that tokenizers tend to handle differently.
tricky_texts = strategies.lists(
    strategies.sampled_from(
        [*" \n\t\r\v\x1c\x85\xa0 　aZ7.,;!'éΣİß語😀́\0", "'s", "the", "<|endoftext|>"]
    )
    | strategies.characters(codec="utf-8"),
    max_size=24,
).map("".join)


def random_text(seed, num_words, vocabulary=5000):
    """Generate random words. Texts with different seeds are very unlikely to share a 5-gram."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_records():
    """Return records with nulls in every column, empty and very long texts, ties and duplicates.

    The duplicates cover both identical rows and different texts that share an id.
    """
    long_text = random_text("long", 30_000)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \n\t", "web"),
        (4, long_text, "books"),
        (5, long_text.replace(" ", "\n"), "books"),
        (6, long_text + " more", "web"),
        (7, "Tie one", "web"),
        (8, "Tie\tone", None),
        (9, random_text("twice", 60), "web"),
        (9, random_text("twice", 60), "web"),
        (10, random_text("first use", 40), "news"),
        (10, random_text("second use", 40), "news"),
        (None, "Tie one", "web"),
        (None, random_text("no id", 50), None),
        (None, None, None),
        (-(2**63), "Ünï 語 😀 it's <|endoftext|> a\xa0b\x00", "web"),
    ]


def to_arrow_table(records):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )


def make_corpus_df(spark, records, num_partitions=3):
    """Build a DataFrame from (doc_id, text, source) records, adding ``CLASHING_COLUMNS``."""
    documents = spark.createDataFrame(to_arrow_table(records)).repartition(
        num_partitions
    )
    return documents.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def write_input_tables(folder, records, labels):
    """Write the job inputs: documents, (doc_id, toxic) labels and an empty embeddings table."""
    documents = to_arrow_table(records)
    for name in CLASHING_COLUMNS:
        documents = documents.append_column(
            name, pa.array(["extra"] * len(records), pa.string())
        )
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    embedding_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    label_rows = [dict(zip(label_schema.names, label)) for label in labels]
    pq.write_table(documents, folder / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(label_rows, label_schema), folder / "labels.parquet"
    )
    pq.write_table(embedding_schema.empty_table(), folder / "embeddings.parquet")
    return str(folder)


def stored_rows(data_dir):
    """Read the documents in ``data_dir`` as (doc_id, text, source) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def nulls_last_key(doc_id):
    """Return a sort key that orders ids with nulls last."""
    return doc_id is None, doc_id or 0

"""Patient directory, identity resolution and patient overlap between organisations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    forall,
    isnotnull,
    lower,
    posexplode,
    struct,
    unix_micros,
    when,
)

from chartlake.gold import read_current_items, filter_identified_patients
from chartlake.model import ADDRESS_COLUMNS, DOCUMENT_KEY, OBSERVATIONS, PATIENT_KEY
from chartlake.operators.graph import connected_components
from chartlake.operators.keyed import join_on
from chartlake.operators.overlap import count_common_members
from chartlake.sources.datasets import read_table
from chartlake.sources.scratch import materialize

IDENTITY_COLUMNS = (*PATIENT_KEY, "patient_street")
MIN_MATCHING_COLUMNS = 3


def build_patient_directory(items: DataFrame) -> DataFrame:
    """Return one row per patient with the latest non-null gender and address, and document stats."""
    is_observation = col("gold_table") == OBSERVATIONS
    sort_key = struct("file_modification_time", is_observation, "change_id")
    gender = when(col("patient_gender").isNotNull(), struct(sort_key, "patient_gender"))
    address = when(
        col("patient_street").isNotNull(), struct(sort_key, *ADDRESS_COLUMNS)
    )
    documents = (
        filter_identified_patients(items)
        .groupBy(*PATIENT_KEY, *DOCUMENT_KEY)
        .agg(F.max(gender).alias("gender"), F.max(address).alias("address"))
    )
    return documents.groupBy(*PATIENT_KEY).agg(
        F.max("gender")["patient_gender"].alias("patient_gender"),
        *[F.max("address")[name].alias(name) for name in ADDRESS_COLUMNS],
        count("*").alias("documents"),
        count_distinct("author_org").alias("organisations"),
        F.min("document_date").alias("first_document"),
        F.max("document_date").alias("last_document"),
    )


def cluster_identities(feed: DataFrame) -> DataFrame:
    """Cluster identities that match on three of first name, last name, birth date and street.

    Matching is case-insensitive. Identities that match on the same three columns form a block.
    Each is linked only to the minimum ID in its block, which connects the block with one edge per
    identity regardless of its size.
    """
    identities = materialize(
        feed.groupBy(*IDENTITY_COLUMNS).agg(F.min("change_id").alias("identity_id"))
    )
    match_columns = {name: lower(name) for name in IDENTITY_COLUMNS}
    match_columns["patient_dob"] = unix_micros("patient_dob").cast("string")
    blocking_keys = [
        array(*columns)
        for columns in combinations(match_columns.values(), MIN_MATCHING_COLUMNS)
    ]
    block_members = identities.select(
        col("identity_id").alias("a"),
        posexplode(array(*blocking_keys)).alias("choice", "values"),
    ).filter(forall("values", isnotnull))
    block_columns = ["choice", "values"]
    edges = join_on(
        block_members,
        block_members.groupBy(*block_columns).agg(F.min("a").alias("b")),
        block_columns,
    )

    components = connected_components(edges).withColumnRenamed("node", "identity_id")
    clustered = identities.join(components, "identity_id", "left").select(
        "identity_id",
        *IDENTITY_COLUMNS,
        coalesce("component", "identity_id").alias("cluster_id"),
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return join_on(clustered, cluster_sizes, ["cluster_id"])


def compute_organisation_overlap(items: DataFrame) -> DataFrame:
    """Return the shared patient count and Jaccard index for each overlapping organisation pair."""
    patient_orgs = (
        filter_identified_patients(items)
        .dropna(subset="author_org")
        .select(*PATIENT_KEY, "author_org")
    )
    patient_orgs = materialize(patient_orgs.distinct())
    patient_counts = patient_orgs.groupBy("author_org").count()
    pairs = count_common_members(patient_orgs, PATIENT_KEY, "author_org").toDF(
        "org_a", "org_b", "patients_shared"
    )
    for side in ("a", "b"):
        pairs = join_on(
            pairs,
            patient_counts.toDF(f"org_{side}", f"patients_{side}"),
            [f"org_{side}"],
        )
    union_size = col("patients_a") + col("patients_b") - col("patients_shared")
    return pairs.withColumn("overlap", col("patients_shared") / union_size)


def patient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a master patient list from the header columns denormalised onto every gold row."""
    return build_patient_directory(read_current_items(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link identities across spelling, name and address changes, since gold has no patient ID."""
    return cluster_identities(read_table(spark, data_dir, "observation_feed"))


def shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of organisations that have patients in common."""
    return compute_organisation_overlap(read_current_items(spark, data_dir))

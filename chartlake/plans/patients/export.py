"""Pseudonymised research export of observations, with patient identifiers replaced by an HMAC."""

import hashlib
import os
from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    isnotnull,
    sha2,
    to_json,
    unhex,
    unix_micros,
    when,
)

from chartlake.functions.times import utc_year
from chartlake.gold import read_current_observations, add_numeric_amount
from chartlake.sources.files import Location
from chartlake.sources.scratch import new_scratch_path

SECRET_ENV_VAR = "CHARTLAKE_EXPORT_SECRET"

# The block size of SHA-256 and the inner and outer pad bytes of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def pseudonymise(observations: DataFrame, secret: str) -> DataFrame:
    """Hash the patient key, drop names, addresses, titles and free text, and reduce dates to years."""
    dob_micros = unix_micros("patient_dob").cast("string")
    identifiers = array("patient_first_name", "patient_last_name", dob_micros)
    pseudonym = hmac_sha256(observations.sparkSession, to_json(identifiers), secret)
    return add_numeric_amount(observations).select(
        "change_id",
        when(forall(identifiers, isnotnull), pseudonym).alias("patient_key"),
        utc_year(col("patient_dob")).alias("birth_year"),
        "patient_gender",
        "patient_state",
        "data_type",
        "obs_code",
        utc_year(col("obs_date")).alias("obs_year"),
        "amount",
        "obs_unit",
    )


def hmac_sha256(spark: SparkSession, message: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA-256. The key is passed as data to keep it out of logged query plans."""
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    padded_keys = [
        bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        for pad in _HMAC_PADS
    ]
    keys_subquery = spark.createDataFrame(pa.table({"keys": [padded_keys]})).scalar()
    inner_hash = sha2(concat(keys_subquery[0], message.cast("binary")), 256)
    return sha2(concat(keys_subquery[1], unhex(inner_hash)), 256)


def replace_export(
    df: DataFrame, root: str, partition_columns: Sequence[str]
) -> DataFrame:
    """Replace ``root/export`` with ``df`` as plain Parquet, and return the rows as written.

    The export is fully written to a staging directory before being renamed into place. Any
    previous export is archived for the owner in ``root/earlier``. Share only ``root/export``:
    access to two exports allows their pseudonyms to be linked.
    """
    root_dir = Location(df.sparkSession, root)
    run_id = uuid4().hex
    staging_dir = root_dir / f"staging-{run_id}"
    export_dir = root_dir / "export"
    archive_dir = root_dir / "earlier"
    staging_dir.make_temporary_folder()
    df.hint("rebalance", *partition_columns).write.parquet(
        str(staging_dir), "append", list(partition_columns)
    )
    if export_dir.exists():
        archive_dir.make_folder()
        export_dir.rename_folder(archive_dir / run_id)
    staging_dir.rename_folder(export_dir)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(str(export_dir))
        .select(*df.columns)
    )


def gold_pseudonymous_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export pseudonymised observations for research, partitioned by data type and year.

    ``secret`` defaults to the ``CHARTLAKE_EXPORT_SECRET`` environment variable; ``ValueError`` is
    raised if neither is set. A rerun replaces the contents of ``output/export``.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"give a secret for the pseudonyms, or set {SECRET_ENV_VAR}")
    pseudonymised = pseudonymise(read_current_observations(spark, data_dir), secret)
    root = output or new_scratch_path(spark, "research_export")
    return replace_export(pseudonymised, root, ("data_type", "obs_year"))

"""Tests for the effects of the Spark session settings used for XML parsing."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf, col, rpad

from chartlake.functions.xml_walk import MAX_VISIT_BATCH_BYTES
from chartlake.session import configure_for_xml
from chartlake.streaming.lake import Lake
from tests.support import cda


def test_silver_stores_variants_without_shredding(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "load_id")
    lake.bronze.append(cda.bronze(spark, cda.document(cda.section(cda.procedure()))))
    lake.silver_flow.rebuild()
    schemas = [
        pq.read_schema(file) for file in (tmp_path / "silver").rglob("*.parquet")
    ]
    field_names = {
        field.name for schema in schemas for field in schema.field("parsed_xml").type
    }
    assert field_names == {"metadata", "value"}


def test_arrow_udf_batch_size_is_bounded_for_large_partitions(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    ids_df = configure_for_xml(spark.newSession()).range(400, numPartitions=1)
    sizes_df = ids_df.select(batch_bytes(rpad(col("id").cast("string"), 100_000, "x")))
    assert max(size for (size,) in sizes_df.collect()) < 9 * 2**20


def test_map_in_arrow_batch_size_respects_max_visit_batch_bytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    ids_df = configure_for_xml(spark.newSession()).range(100, numPartitions=1)
    texts_df = ids_df.select(rpad(col("id").cast("string"), 100_000, "x").alias("text"))
    sizes_df = texts_df.mapInArrow(get_batch_sizes, "bytes long")
    assert max(size for (size,) in sizes_df.collect()) < MAX_VISIT_BATCH_BYTES + 110_000

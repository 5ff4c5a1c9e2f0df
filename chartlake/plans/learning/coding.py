"""Predict standard codes where senders omit them or use local codes.

One in five labelled examples is held out of training, so accuracy can be measured from the
output: compare ``predicted_code`` with the actual code in the ``test`` rows.
"""

from collections.abc import Iterator
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    when,
)

from chartlake.documents.parse import visit_documents
from chartlake.documents.paths import SECTION_PATHS, TOP_SECTIONS
from chartlake.functions.xml_walk import read_literal
from chartlake.gold import has_data_type, add_numeric_amount
from chartlake.model import LAB_RESULTS
from chartlake.operators.voting import evidence, predict_by_votes, words
from chartlake.sources.datasets import read_documents, read_table
from chartlake.sources.scratch import materialize

HOLDOUT_INTERVAL = 5


def classify_sections(bronze: DataFrame) -> DataFrame:
    """Predict the code of each top-level section from its title, entries and narrative."""
    schema = """
        section_no int, section_code string, title string, entries array<string>,
        entry_codes array<string>, markup array<string>, narrative string"""
    sections = visit_documents(bronze, _extract_section_features, schema)
    title = coalesce(lower("title"), lit(""))
    features = array(
        evidence("title", array(title), 4.0),
        evidence("title above entries", array(concat_ws("|", title, "entries")), 4.0),
        evidence("title word", words(title), 1.0),
        evidence("entry", col("entries"), 2.0),
        evidence("entry code", col("entry_codes"), 2.0),
        evidence("markup", col("markup"), 0.5),
        evidence("narrative word", words(col("narrative")), 1.0),
    )
    role = _assign_row_role(col("section_code").isNull(), "uncoded", col("load_id"))
    examples = sections.select(
        "load_id", "section_no", "section_code", role, features.alias("features")
    )
    return _predict_codes(examples, ["load_id", "section_no"], "section_code")


def _extract_section_features(root: Element) -> Iterator[tuple]:
    for section_no, section in enumerate(root.iterfind(TOP_SECTIONS), 1):
        yield (
            section_no,
            read_literal(section, SECTION_PATHS["section_code"]),
            read_literal(section, SECTION_PATHS["section_title"]),
            sorted({statement.tag for statement in section.iterfind("entry/*")}),
            [code.get("code") for code in section.iterfind("entry//code")],
            [block.tag for block in section.iterfind("text/*")],
            " ".join(
                fragment
                for text in section.iterfind("text")
                for fragment in text.itertext()
            ),
        )


def map_lab_terms(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict a catalog code for each lab term from its name, unit and typical value."""
    term_columns = ("author_org", "obs_code", "obs_name", "obs_unit")
    terms = (
        add_numeric_amount(feed.filter(has_data_type(LAB_RESULTS)))
        .groupBy(*term_columns)
        .agg(
            F.min("change_id").alias("term_id"),
            _mean_magnitude_bucket(col("amount")).alias("magnitude"),
        )
        .join(catalog.select("code"), col("obs_code") == col("code"), "left")
    )
    name = lower("obs_name")
    unit = coalesce(lower("obs_unit"), lit(""))
    name_ngrams = regexp_extract_all(concat(lit(" "), name), lit("(?=(.{4}))"), 1)
    # Include adjacent buckets so that similar values still match across a bucket boundary.
    magnitudes = [
        concat_ws(" ", unit, col("magnitude") + offset) for offset in (-1, 0, 1)
    ]
    features = array(
        evidence("name", array(name), 8.0),
        evidence("name fragment", name_ngrams, 6.0),
        evidence("unit", array(unit), 1.0),
        evidence("unit and value", array(*magnitudes), 2.0),
    )
    role = _assign_row_role(col("code").isNull(), "local", col("term_id"))
    examples = terms.select("term_id", *term_columns, role, features.alias("features"))
    return _predict_codes(examples, ["term_id"], "obs_code")


def _mean_magnitude_bucket(amount: Column) -> Column:
    """Return the mean log-scale bucket of a group's positive amounts, in steps of about 20%."""
    return floor(avg(floor(log2(amount) * 4)))


def _assign_row_role(
    is_unlabelled: Column, unlabelled_role: str, split_key: Column
) -> Column:
    role = when(is_unlabelled, unlabelled_role).when(
        split_key % HOLDOUT_INTERVAL == 0, "test"
    )
    return role.otherwise("train").alias("row_role")


def _predict_codes(
    examples: DataFrame, keys: list[str], label_column: str
) -> DataFrame:
    label = when(col("row_role") == "train", col(label_column))
    predictions = predict_by_votes(materialize(examples), keys, label)
    return predictions.withColumnRenamed("prediction", "predicted_code")


def section_code_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest codes for uncoded sections, which otherwise produce no lab or surgical rows."""
    return classify_sections(read_documents(spark, data_dir))


def local_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog code for each sender's local lab codes."""
    feed = read_table(spark, data_dir, "observation_feed")
    return map_lab_terms(feed, read_table(spark, data_dir, "code_catalog"))

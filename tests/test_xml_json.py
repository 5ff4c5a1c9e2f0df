"""Tests that parsing XML via JSON yields the same variant trees as Spark's native conversion."""

import random

from pyspark.sql.functions import col, raise_error, schema_of_variant, struct, to_json

from chartlake.documents.readers import SILVER_READER
from chartlake.functions import xml_json
from chartlake.functions.values import evaluate_once
from chartlake.functions.xml_variant import variant_tree
from tests.support import cda

# All values and documents here are synthetic; the malformed ones are intentional.
VALUES = [
    *"TRUE false falſe +5 -0 007 1.50 .5 -.5 5. 1e3 1E-3 1,000 1,2.5 ,-1 , . - -0.0".split(),
    *"1e40 1e-40 ٣ 1_0 NaN 1d 1.2.3 null +-1 9223372036854775807 9223372036854775808".split(),
    *["", " ", " 7\n", "\xa0", " x", "a\r\nb\tc\r", "\nd", "\x85", " ", "\U0001f600"],
    *[
        "&#32;",
        "&#10;1",
        "&#13;",
        "&quot;\\",
        "a &amp; b",
        "]",
        "9" * 36,
        "9" * 39,
        "." + "1" * 39,
    ],
]
NAMES = [
    "a",
    "A",
    "b",
    "p:a",
    "_a",
    "_VALUE",
    "VALUE",
    "\xe9",
    "xmlns",
    "xmlns:p",
    "xml:lang",
]
MARKUP = [
    "<!-- c -->",
    "<?pi x?>",
    "<![CDATA[]]>",
    "<![CDATA[ ]]>",
    "<![CDATA[<!--1-->]]>",
]
XML_PROLOGS = [
    *[""] * 6,
    "﻿",
    "<?style a?><!-- c -->\n",
    '<?xml version="1.0" encoding="ISO-8859-1"?>',
    "<?xml version='1.1'?>",
    '<!DOCTYPE a [<!ATTLIST a b CDATA "1">]>',
]


def generate_random_element(rng, depth):
    def generate_child():
        if depth and rng.random() < 0.5:
            return generate_random_element(rng, depth - 1)
        return rng.choice(MARKUP if rng.random() < 0.2 else VALUES)

    tag = rng.choice(NAMES)
    attribute_names = rng.sample(NAMES, rng.choice([0, 0, 1, 2]))
    attributes = "".join(f' {name}="{rng.choice(VALUES)}"' for name in attribute_names)
    return f"<{tag}{attributes}>{''.join(generate_child() for _ in range(rng.randrange(5)))}</{tag}>"


def generate_fuzz_documents(count):
    rng = random.Random(3)
    suffixes = [*[""] * 9, "\n<!-- c -->", "<b/>", "&"]
    documents = [
        rng.choice(XML_PROLOGS) + generate_random_element(rng, 2) + rng.choice(suffixes)
        for _ in range(count)
    ]
    documents += [f'<r a="{value}"><b>{value}</b></r>' for value in VALUES]
    documents += ["", "<r>", "<r>&x;</r>", "<a>" * 1100 + "</a>" * 1100]
    return [None, b"<r>\xed\xa0\x80\xff</r>", *(xml.encode() for xml in documents)]


def find_mismatches(spark, contents):
    def describe_variant(col_name):
        return struct(
            to_json(col_name), schema_of_variant(col_name), col(col_name).cast("string")
        )

    xml_col = col("content").cast("string")
    df = spark.createDataFrame([(content,) for content in contents], "content binary")
    df = df.withColumn("own", evaluate_once(xml_json.whole_tree(xml_col)))
    df = df.withColumn("spark", evaluate_once(variant_tree(xml_col)))
    rows = df.select(
        "content", describe_variant("own"), describe_variant("spark")
    ).collect()
    return [row for row in rows if tuple(row[1]) != tuple(row[2])]


def test_fuzzed_documents_match_spark_trees_and_types(spark):
    assert find_mismatches(spark, generate_fuzz_documents(2000)) == []


def test_silver_avoids_slow_fallback_for_typical_document(spark, monkeypatch):
    error_col = raise_error("converted slowly").cast("variant")
    monkeypatch.setattr(xml_json, "variant_tree", lambda text: error_col)
    xml = '<?xml version="1.0"?><r x:t="PQ"><a v="1.50"/><a>0<!-- c -->2</a></r>'
    silver_df = SILVER_READER.parse(cda.bronze(spark, xml))
    assert (
        silver_df.select(to_json("parsed_xml")).first()[0]
        == '{"_x:t":"PQ","a":[{"_v":1.5},2]}'
    )


def test_corrupted_documents_match_spark_trees_or_nulls(spark):
    rng = random.Random(5)
    tokens = [
        *"<>/&;=\"' \t\n!?-]:",
        "",
        "&#xD800;",
        "&#x41;",
        "&#99999999999;",
        "&lt;",
        "<!--",
    ]

    def corrupt(xml):
        position = rng.randrange(len(xml))
        return xml[:position] + rng.choice(tokens) + xml[position + rng.randrange(2) :]

    assert (
        find_mismatches(
            spark,
            [corrupt(generate_random_element(rng, 2)).encode() for _ in range(3000)],
        )
        == []
    )


def test_empty_element_with_single_attribute_matches_spark(spark):
    assert (
        find_mismatches(
            spark, [f'<r><a b="{value}"/></r>'.encode() for value in VALUES]
        )
        == []
    )

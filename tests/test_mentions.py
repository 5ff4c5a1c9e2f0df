"""Tests for finding mentions of catalog terms in narrative text."""

import re
from collections import Counter

from chartlake.plans.extracts import mentions
from chartlake.sources.table import Table
from tests.support import cda
from tests.support.brute_force import parsed
from tests.support.compare import table, collect_row_counts


def extract_spaced_text(node):
    return "".join(
        p if isinstance(p, str) else f" {extract_spaced_text(p)} " for p in node.content
    )


def test_mentions_match_brute_force_search(spark, sample_dir, tmp_path):
    catalog = [
        row for row in table(sample_dir, "code_catalog") if row["kind"] != "group"
    ]
    terms = {
        row["code"]: " ".join(row["display_name"].lower().split()) for row in catalog
    }
    expected_narratives = Counter()
    expected_mentions = Counter()
    for bronze_row, root in parsed(table(sample_dir, "bronze_files")):
        codes = {node.literal("@code") for _, node, _ in root.below()}
        for path, node, _ in root.below():
            if path.endswith("section/text"):
                text = " ".join(extract_spaced_text(node).split())
                expected_narratives[bronze_row["load_id"], text] += 1
                text = text.lower()
                for code, term in terms.items():
                    if term in text and re.search(
                        rf"(?<!\w){re.escape(term)}(?!\w)", text
                    ):
                        expected_mentions[
                            bronze_row["load_id"], code, code in codes
                        ] += 1
    actual = mentions.narrative_term_mentions(
        spark, sample_dir, str(tmp_path)
    ).collect()
    assert {
        (row.load_id, row.code, row.coded): row.narratives for row in actual
    } == expected_mentions
    assert collect_row_counts(Table(spark, tmp_path).read()) == expected_narratives


def test_terms_match_whole_words_across_tags_ignoring_case_and_spacing(spark):
    names = [
        "Knee  repair",
        "KNEE",
        "knee",
        "nee",
        "B12 (a.k.)",
        "%",
        "+",
        " ",
        "É",
        "é",
    ]
    names.append("aspirin")
    catalog = [
        {"code": str(i), "kind": "lab", "display_name": name}
        for i, name in enumerate(names)
    ]
    catalog.append({"code": "all", "kind": "group", "display_name": "knee"})
    subsection = cda.section(code=" 1 ", text="Left knee, É, 5% and asp<b/>irin")
    section = cda.section(
        text="<b>knee</b>\nREPAIR + b12 (a.k.) knee", subsections=[subsection]
    )
    narratives_df = mentions.extract_narratives(
        cda.bronze(spark, cda.document(section), None)
    )
    mentions_df = mentions.find_term_mentions(
        narratives_df, cda.frame(spark, "code_catalog", catalog)
    )
    assert sorted(mentions_df.drop("load_id").collect()) == [
        ("0", 1, False),
        ("1", 2, True),
        ("2", 2, False),
        ("4", 1, False),
        ("6", 1, False),
        ("8", 1, False),
    ]

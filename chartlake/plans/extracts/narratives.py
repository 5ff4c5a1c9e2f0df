"""Extract the narrative text referenced by coded procedures."""

from collections.abc import Iterator
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_replace, trim

from chartlake.documents.parse import visit_documents
from chartlake.documents.paths import TOP_SECTIONS
from chartlake.functions.xml_struct import XML_WHITESPACE
from chartlake.functions.xml_walk import read_literal
from chartlake.sources.datasets import read_documents


def narratives(bronze: DataFrame) -> DataFrame:
    """Return each procedure's ``text_ref`` and the referenced text, if its ID is unambiguous."""
    schema = "section_no int, procedure_no int, text_ref string, narrative string"
    normalised_text = trim(regexp_replace("narrative", f"[{XML_WHITESPACE}]+", " "))
    references = visit_documents(bronze, _resolve_text_references, schema)
    return references.select(
        "load_id",
        "section_no",
        "procedure_no",
        "text_ref",
        nullif(normalised_text, lit("")).alias("narrative"),
    )


def _resolve_text_references(root: Element) -> Iterator[tuple]:
    for section_no, section in enumerate(root.iterfind(TOP_SECTIONS), 1):
        text_by_id = {}
        for element in section.iterfind("text//*[@ID]"):
            element_id = read_literal(element, "@ID")
            text_by_id[element_id] = (
                None if element_id in text_by_id else "".join(element.itertext())
            )
        for procedure_no, procedure in enumerate(
            section.iterfind("entry/procedure"), 1
        ):
            reference = read_literal(procedure, "text/reference/@value")
            reference = reference or read_literal(procedure, "text/@reference")
            narrative = reference and text_by_id.get(reference.removeprefix("#"))
            yield section_no, procedure_no, reference, narrative


def procedure_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinician's narrative for each procedure, resolved from its text reference."""
    return narratives(read_documents(spark, data_dir))

"""Readers that parse documents and extract their fields for flattening.

``SilverReader`` and ``PlainReader`` return the same values: the former from the full tree stored in
silver, the latter from a cheaper parse of only the selected columns. ``AnyShapeReader`` also
extracts the data that those two miss because of a document's structure.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, arrays_zip, size, transform, when

from chartlake.documents import paths
from chartlake.documents.parse import parse_documents
from chartlake.functions import xml_json, xml_struct, xml_variant
from chartlake.functions.times import any_precision_time, full_time
from chartlake.functions.values import make_struct
from chartlake.model import OBSERVATION_COLUMNS, PROCEDURE_COLUMNS


@dataclass(frozen=True)
class DocumentReader(ABC):
    """Base class for reading the selected ``columns`` from documents. Flattening omits the rest."""

    columns: tuple[str, ...] = (*OBSERVATION_COLUMNS, *PROCEDURE_COLUMNS)

    def parse(self, bronze: DataFrame) -> DataFrame:
        """Parse bronze rows into silver rows with ``parsed_xml`` in this reader's tree format."""
        return parse_documents(bronze, self.tree)

    def values(
        self, element: Column, column_paths: Mapping[str, str]
    ) -> dict[str, Column]:
        """Extract each selected column in ``column_paths`` from its path relative to an element."""
        return {
            n: self.value(element, path)
            for n, path in column_paths.items()
            if n in self.columns
        }

    def header(self, tree: Column) -> dict[str, Column]:
        """Extract the selected document, patient and author columns."""
        return self.values(tree, paths.HEADER_PATHS)

    def components(self, tree: Column) -> Column:
        """Return the body components whose sections are searched for items, or null."""
        return self.members(tree, paths.BODY_COMPONENTS)

    def time(self, text: Column) -> Column:
        """Parse an HL7 timestamp, returning null if it is invalid."""
        return full_time(text)

    @abstractmethod
    def tree(self, text: Column) -> Column:
        """Parse a document, returning null if the text is null or corrupt."""

    @abstractmethod
    def value(self, element: Column, path: str) -> Column:
        """Return the text at a path, or null."""

    @abstractmethod
    def members(self, element: Column, path: str) -> Column:
        """Return the array of elements at a path that is expected to repeat, or null."""

    @abstractmethod
    def records(
        self, element: Column, path: str, column_paths: Mapping[str, str]
    ) -> Column:
        """Return an array of ``values`` structs, one per element at a path expected to occur once."""

    @abstractmethod
    def is_repeated(self, element: Column, path: str) -> Column:
        """Check whether there are two or more elements at a path."""


class SilverReader(DocumentReader):
    """Plain-mode reader for the full VARIANT tree. Body components are first cast to structs."""

    def tree(self, text: Column) -> Column:
        return xml_json.whole_tree(text)

    def header(self, tree: Column) -> dict[str, Column]:
        return {
            n: xml_variant.plain(tree, p)
            for n, p in paths.HEADER_PATHS.items()
            if n in self.columns
        }

    def components(self, tree: Column) -> Column:
        def cast_sections(leaf_paths: list[str]) -> Column:
            return xml_variant.get_repeated_structs(
                tree, paths.BODY_COMPONENTS, leaf_paths
            )["section"]

        prefix = f"{paths.BODY_COMPONENTS}/"
        selected_paths = [
            p[len(prefix) :]
            for p in paths.get_column_paths(self.columns)
            if p.startswith(prefix)
        ]
        arrays = [cast_sections(selected_paths).alias("section")]
        # A field cannot be both a struct and an array, so each repeated path needs a separate cast.
        for path, item in paths.REPEATED_ITEM_PATHS.items():
            if leaf_paths := [
                p for p in selected_paths if p.startswith(f"{path}/{item}/")
            ]:
                sections = cast_sections(
                    [leaf.replace(path, f"{path}*", 1) for leaf in leaf_paths]
                )
                arrays.append(
                    reduce(getitem, path.split("/")[1:], sections).alias(path)
                )
        return arrays_zip(*arrays)

    def value(self, element: Column, path: str) -> Column:
        return reduce(getitem, path.replace("@", "_").split("/"), element)

    def members(self, element: Column, path: str) -> Column:
        return element[path]

    def records(
        self, element: Column, path: str, column_paths: Mapping[str, str]
    ) -> Column:
        return array(make_struct(self.values(self.value(element, path), column_paths)))

    def is_repeated(self, element: Column, path: str) -> Column:
        return self.members(element, path).isNotNull()


class PlainReader(DocumentReader):
    """Plain-mode reader that parses only the selected columns, for jobs that read raw XML."""

    def tree(self, text: Column) -> Column:
        return xml_struct.parse_plain_tree(text, paths.get_column_paths(self.columns))

    def value(self, element: Column, path: str) -> Column:
        return xml_struct.plain(element, path)

    def members(self, element: Column, path: str) -> Column:
        elements = xml_struct.reach(element, path)
        return when(array_size(elements) > 1, elements)

    def records(
        self, element: Column, path: str, column_paths: Mapping[str, str]
    ) -> Column:
        elements = xml_struct.reach(element, path)
        single_or_empty = when(array_size(elements) == 1, elements).otherwise(array())
        return transform(
            single_or_empty, lambda item: make_struct(self.values(item, column_paths))
        )

    def is_repeated(self, element: Column, path: str) -> Column:
        return self.members(element, path).isNotNull()


class AnyShapeReader(DocumentReader):
    """Literal-mode reader that handles single or repeated elements and any timestamp precision."""

    def components(self, tree: Column) -> Column:
        # Wrap each section in its own component so that items keep the correct section code when
        # several sections share a component.
        sections = self.members(tree, paths.TOP_SECTIONS)
        return transform(
            sections, lambda section: make_struct({"section": array(section)})
        )

    def time(self, text: Column) -> Column:
        return any_precision_time(text)

    def tree(self, text: Column) -> Column:
        return xml_struct.parse_literal_tree(text, paths.get_column_paths(self.columns))

    def value(self, element: Column, path: str) -> Column:
        return xml_struct.literal(element, path)

    def members(self, element: Column, path: str) -> Column:
        return xml_struct.every(element, path)

    def records(
        self, element: Column, path: str, column_paths: Mapping[str, str]
    ) -> Column:
        return transform(
            self.members(element, path),
            lambda e: make_struct(self.values(e, column_paths)),
        )

    def is_repeated(self, element: Column, path: str) -> Column:
        return size(self.members(element, path)) > 1


SILVER_READER = SilverReader()

"""Mappings from column names to XML paths in an HL7 CDA document."""

from collections.abc import Collection
from dataclasses import dataclass

PATIENT_ROLE = "recordTarget/patientRole"
BODY_COMPONENTS = "component/structuredBody/component"
TOP_SECTIONS = f"{BODY_COMPONENTS}/section"

# Paths relative to the root element.
HEADER_PATHS = {
    "title": "title",
    "patient_first_name": f"{PATIENT_ROLE}/patient/name/given",
    "patient_last_name": f"{PATIENT_ROLE}/patient/name/family",
    "patient_gender": f"{PATIENT_ROLE}/patient/administrativeGenderCode/@code",
    "patient_dob": f"{PATIENT_ROLE}/patient/birthTime/@value",
    "patient_street": f"{PATIENT_ROLE}/addr/streetAddressLine",
    "patient_city": f"{PATIENT_ROLE}/addr/city",
    "patient_state": f"{PATIENT_ROLE}/addr/state",
    "patient_zip": f"{PATIENT_ROLE}/addr/postalCode",
    "document_date": "effectiveTime/@value",
    "author_org": "author/assignedAuthor/representedOrganization/name",
}

# Paths relative to a section.
SECTION_PATHS = {
    "section_title": "title",
    "section_code": "code/@code",
    "section_display_name": "code/@displayName",
}

# Maps each array path (relative to a body component) to the item that its elements contain.
REPEATED_ITEM_PATHS = {
    "section/entry": "procedure",
    "section/entry/organizer/component": "observation",
}


@dataclass(frozen=True)
class ItemSpec:
    """A clinical statement type: its path within an entry and its relative column paths."""

    kind: str
    path: str
    columns: dict[str, str]
    fixed_unit: str | None = None

    @property
    def code_path(self) -> str:
        return self.columns.get("obs_code") or self.columns["proc_code"]


_DRUG_CODE_PATH = "consumable/manufacturedProduct/manufacturedMaterial/code"
_ALLERGEN_CODE_PATH = (
    "entryRelationship/observation/participant/participantRole/playingEntity/code"
)

RESULT = ItemSpec(
    "result",
    "organizer/component/observation",
    {
        "obs_code": "code/@code",
        "obs_name": "code/@displayName",
        "obs_date": "effectiveTime/@value",
        "obs_value": "value/@value",
        "obs_unit": "value/@unit",
        "obs_status": "statusCode/@code",
        "obs_id": "id/@root",
        "obs_id_extension": "id/@extension",
    },
)
MEDICATION = ItemSpec(
    "medication",
    "substanceAdministration",
    {
        "obs_code": f"{_DRUG_CODE_PATH}/@code",
        "obs_name": f"{_DRUG_CODE_PATH}/@displayName",
        "obs_date": "effectiveTime/low/@value",
        "obs_value": "doseQuantity/@value",
        "obs_status": "statusCode/@code",
        "obs_id": "id/@root",
        "obs_id_extension": "id/@extension",
    },
    fixed_unit="dose",
)
ALLERGY = ItemSpec(
    "allergy",
    "act",
    {
        "obs_code": f"{_ALLERGEN_CODE_PATH}/@code",
        "obs_name": f"{_ALLERGEN_CODE_PATH}/@displayName",
        "obs_date": "effectiveTime/low/@value",
        "obs_value": "entryRelationship/observation/value/@displayName",
        "obs_status": "statusCode/@code",
        "obs_id": "id/@root",
        "obs_id_extension": "id/@extension",
    },
    fixed_unit="allergy",
)
PROCEDURE = ItemSpec(
    "procedure",
    "procedure",
    {
        "proc_code": "code/@code",
        "proc_name": "code/@displayName",
        "proc_code_system": "code/@codeSystem",
        "proc_date": "effectiveTime/@value",
        "proc_status": "statusCode/@code",
        "proc_id": "id/@root",
        "proc_id_extension": "id/@extension",
        "proc_text_ref": "text/@reference",
        "proc_class": "@classCode",
        "proc_mood": "@moodCode",
        "proc_template_id": "templateId/@root",
    },
)
ITEM_SPECS = (RESULT, MEDICATION, ALLERGY, PROCEDURE)


def get_column_paths(columns: Collection[str]) -> list[str]:
    """Return the source paths of the given columns, relative to the root element."""
    paths_by_prefix = {"": HEADER_PATHS, f"{TOP_SECTIONS}/": SECTION_PATHS}
    paths_by_prefix |= {
        f"{TOP_SECTIONS}/entry/{spec.path}/": spec.columns for spec in ITEM_SPECS
    }
    return [
        prefix + path
        for prefix, paths in paths_by_prefix.items()
        for column, path in paths.items()
        if column in columns
    ]

"""Column names, keys and codes shared across layers."""

# Documents, patients and gold rows have no IDs of their own, so they use composite natural keys.
DOCUMENT_KEY = ("title", "document_date", "author_org")
PATIENT_KEY = ("patient_first_name", "patient_last_name", "patient_dob")
OBSERVATION_KEY = (*DOCUMENT_KEY, "obs_id")
PROCEDURE_KEY = (*DOCUMENT_KEY, "proc_id")

# The lossless tables also key on the patient and the full ID. An occurrence number distinguishes
# items with duplicate or missing IDs within a document.
OCCURRENCE_COLUMN = "id_occurrence"
FULL_OBSERVATION_KEY = (
    *DOCUMENT_KEY,
    *PATIENT_KEY,
    "obs_id",
    "obs_id_extension",
    OCCURRENCE_COLUMN,
)
FULL_PROCEDURE_KEY = (
    *DOCUMENT_KEY,
    *PATIENT_KEY,
    "proc_id",
    "proc_id_extension",
    OCCURRENCE_COLUMN,
)

# Sequence columns for ordering loads and change rows; greater values mean a newer version.
LOAD_SEQUENCE = ("file_modification_time", "load_id")
FEED_SEQUENCE = ("file_modification_time", "change_id")

ADDRESS_COLUMNS = ("patient_street", "patient_city", "patient_state", "patient_zip")
HEADER_COLUMNS = (
    "title",
    "patient_first_name",
    "patient_last_name",
    "patient_gender",
    "patient_dob",
    *ADDRESS_COLUMNS,
    "document_date",
    "author_org",
)
SECTION_COLUMNS = ("section_title", "section_code", "section_display_name")
_ROW_CONTEXT_COLUMNS = (
    "file_name",
    "file_modification_time",
    *HEADER_COLUMNS,
    *SECTION_COLUMNS,
)
OBSERVATION_COLUMNS = (
    *_ROW_CONTEXT_COLUMNS,
    "data_type",
    "obs_code",
    "obs_name",
    "obs_date",
    "obs_value",
    "obs_unit",
    "obs_status",
    "obs_id",
)
PROCEDURE_COLUMNS = (
    *_ROW_CONTEXT_COLUMNS,
    "data_type",
    "proc_code",
    "proc_name",
    "proc_code_system",
    "proc_date",
    "proc_status",
    "proc_id",
    "proc_text_ref",
    "proc_class",
    "proc_mood",
    "proc_template_id",
)
# Timestamp columns extracted from a document; all other extracted columns are strings.
TIME_COLUMNS = ("patient_dob", "document_date", "obs_date", "proc_date")

# Values of the gold_table column in outputs that combine both tables.
OBSERVATIONS = "observations"
PROCEDURES = "procedures"

# Values of the data_type column.
VITAL_SIGNS = "VITAL_SIGNS"
LAB_RESULTS = "LAB_RESULTS"
MEDICATIONS = "MEDICATIONS"
ALLERGIES = "ALLERGIES"
DIRECT_PROCEDURE = "DIRECT_PROCEDURE"
MULTI_ENTRY_PROCEDURE = "MULTI_ENTRY_PROCEDURE"
SURGICAL_PROCEDURE = "SURGICAL_PROCEDURE"

# LOINC codes of the laboratory results and surgical history sections.
LAB_SECTION_CODES = ("30954-2", "11502-2", "33747-0")
SURGICAL_SECTION_CODE = "47519-4"

# Catalog code and standard unit of each vital sign.
VITALS = {
    "systolic": ("900001-1", "mm[Hg]"),
    "diastolic": ("900002-2", "mm[Hg]"),
    "pulse": ("900003-3", "/min"),
    "weight_kg": ("900005-5", "kg"),
    "height_cm": ("900006-6", "cm"),
}

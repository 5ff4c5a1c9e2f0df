"""Plain Python change feed helpers for jobs whose results are checked against bounds."""

import re
import statistics
from collections import defaultdict

from tests.support.compare import table


def get_latest_records(data_dir, feed):
    """Return the latest record for each key in the observation or procedure feed."""
    key_columns = ("title", "document_date", "author_org", "obs_id", "proc_id")
    changes = table(data_dir, f"{feed}_feed")
    changes.sort(key=lambda row: (row["file_modification_time"], row["change_id"]))
    return list({tuple(map(row.get, key_columns)): row for row in changes}.values())


def patient(row):
    """Return the patient key (first name, last name, birth date), or None if any part is null."""
    patient_key = (
        row["patient_first_name"],
        row["patient_last_name"],
        row["patient_dob"],
    )
    return None if None in patient_key else patient_key


def amount(row):
    numeric_match = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", row["obs_value"] or "")
    return float(row["obs_value"]) if numeric_match else None


def median_readings(observations, code, unit):
    """Return each patient's median reading for a code and unit, using values from 20 to 300."""
    readings = defaultdict(list)
    for row in filter(patient, observations):
        if (row["obs_code"], row["obs_unit"]) == (code, unit) and 20 <= (
            amount(row) or 0
        ) <= 300:
            readings[patient(row)].append(amount(row))
    return {
        patient_key: statistics.median(values)
        for patient_key, values in readings.items()
    }

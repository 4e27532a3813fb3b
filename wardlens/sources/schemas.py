"""Declared column types of the hospital tables. Inputs may have extra columns and any column order."""

from collections.abc import Mapping

LABEL_COLUMN = "hospital_expire_flag"

COLUMN_TYPES = {
    "patients": {
        "line_no": "bigint",
        "subject_id": "bigint",
        "gender": "string",
        "anchor_age": "int",
        "anchor_year": "int",
        "dod": "date",
    },
    "admissions": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "deathtime": "timestamp_ntz",
        "admission_type": "string",
        "admission_location": "string",
        "discharge_location": "string",
        "insurance": "string",
        "hospital_expire_flag": "int",
    },
    "labevents": {
        "labevent_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
        "flag": "string",
        "comments": "string",
    },
    "lab_csv_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "diagnoses_icd": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "seq_num": "int",
        "icd_code": "string",
        "icd_version": "string",
    },
    "icustays": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "stay_id": "bigint",
        "first_careunit": "string",
        "last_careunit": "string",
        "intime": "timestamp_ntz",
        "outtime": "timestamp_ntz",
        "los": "double",
    },
    "chartevents": {
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "stay_id": "bigint",
        "caregiver_id": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "itemid": "bigint",
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
        "warning": "int",
    },
    "d_items": {
        "itemid": "bigint",
        "label": "string",
        "abbreviation": "string",
        "linksto": "string",
        "category": "string",
        "unitname": "string",
        "param_type": "string",
        "lownormalvalue": "double",
        "highnormalvalue": "double",
        "line_no": "bigint",
    },
    "icd10_to_icd9": {"icd10": "string", "icd9": "string"},
    "icd9_to_ccs": {"icd9": "string", "ccs": "string"},
}

COHORT_TYPES = {**COLUMN_TYPES["admissions"], **COLUMN_TYPES["patients"]}
FEATURE_MAP_TYPES = {**COLUMN_TYPES["d_items"], "cluster": "bigint"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())

"""Feature engineering and model settings, with their defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Item id to test name for the twenty routine lab tests.
LAB_PANEL = {
    50868: "Anion Gap",
    51006: "BUN",
    50882: "Bicarbonate",
    50893: "Calcium",
    50902: "Chloride",
    50912: "Creatinine",
    50931: "Glucose",
    51221: "Hematocrit",
    51222: "Hemoglobin",
    51248: "MCH",
    51249: "MCHC",
    51250: "MCV",
    50960: "Magnesium",
    50970: "Phosphate",
    51265: "Platelet",
    50971: "Potassium",
    51279: "RBC",
    51277: "RDW",
    50983: "Sodium",
    51301: "WBC",
}

# Path of each table, relative to the folder of raw hospital exports.
INPUT_FILES = {
    "admissions": "hosp/admissions.csv",
    "patients": "hosp/patients.csv",
    "labevents": "hosp/labevents.csv",
    "diagnoses_icd": "hosp/diagnoses_icd.csv",
    "chartevents": "icu/chartevents.csv",
    "d_items": "icu/d_items.csv",
    "icustays": "icu/icustays.csv",
}

# Strings that represent null in hospital exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Attributes:
        input_files: path of each CSV table, absolute or relative to the raw folder. May include the
            ``icd10_to_icd9`` and ``icd9_to_ccs`` crosswalks.
        null_tokens: strings parsed as null in every column of those files.
        lab_panel: lab tests to use as features; several ids may share a name.
        min_coverage_pct: minimum percentage of ICU stays in which a chart item must occur to be kept.
        encoder: ``"word_vectors"``, ``"trigrams"``, ``"onnx:"`` followed by the folder of an ONNX
            sentence encoder, or the name of a sentence-transformers model.
        merge_distance: average cosine distance below which clusters of chart items are merged.
        test_size: fraction of labelled admissions held out for testing.
        seed: random seed for the train/test split and the models.
        trees: number of boosted trees per model.
        learning_rate: shrinkage applied to each tree.
        history_end: cutoff date for training on historical data; admissions on or after it count as new.
        bins: maximum number of bins per feature when searching for splits.
    """

    input_files: Mapping[str, str] = field(default_factory=INPUT_FILES.copy)
    null_tokens: Sequence[str] = NULL_TOKENS
    lab_panel: Mapping[int, str] = field(default_factory=LAB_PANEL.copy)
    min_coverage_pct: float = 1.0
    encoder: str = "word_vectors"
    merge_distance: float = 0.25
    test_size: float = 0.2
    seed: int = 42
    trees: int = 200
    learning_rate: float = 0.05
    history_end: str = "2024-01-01"
    bins: int = 255


DEFAULTS = Settings()

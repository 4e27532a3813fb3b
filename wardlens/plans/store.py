"""The five persisted feature engineering outputs, each built on first access and then reused."""

from collections.abc import Callable, Mapping
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.names import require_columns
from wardlens.operators.embedding import Encoder
from wardlens.operators.joins import require_unique
from wardlens.plans.cohort import build_cohort
from wardlens.plans.diagnoses import build_diagnosis_features
from wardlens.plans.icu import build_icu_block, compute_stay_item_totals
from wardlens.plans.items import build_item_feature_map, resolve_encoder
from wardlens.plans.labs import build_lab_features
from wardlens.plans.matrix import Blocks
from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import scratch_path, materialize
from wardlens.runtime.session import run_concurrently
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.outputs import Output, materialize_once, get_table_version
from wardlens.sources.schemas import COHORT_TYPES, FEATURE_MAP_TYPES
from wardlens.sources.tables import ParquetTables, Tables

OUTPUT_FOLDERS = {
    "cohort": "cohort.csv",
    "labs": "labs.parquet",
    "diagnoses": "diagnoses.parquet",
    "feature_map": "feature_map.csv",
    "icu": "icu.parquet",
}
_INPUTS_BY_OUTPUT = {
    "cohort": ("admissions", "patients"),
    "labs": ("labevents",),
    "diagnoses": ("diagnoses_icd", "icd10_to_icd9", "icd9_to_ccs"),
    "feature_map": ("chartevents", "icustays", "d_items"),
    "icu": ("chartevents", "icustays"),
}


class FeatureStore:
    """Builds and loads the feature tables in an output folder for a single run.

    An output is built if it is missing, partially written or was created with different settings. The ICU
    block is also rebuilt when the feature map changes. Input tables are loaded lazily.

    Args:
        out_dir: output folder. Defaults to a scratch folder on the cluster's shared storage.
        force: rebuild every requested output. Required after the input data changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        out_dir: str | None = None,
        settings: Settings = DEFAULTS,
        force: bool = False,
    ):
        self.spark = spark
        self.tables = tables
        self.out_dir = out_dir or scratch_path(spark, "features")
        self.settings = settings
        self.outputs: dict[str, Output] = {}
        self._force = force

    @classmethod
    def over_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> "FeatureStore":
        """Create a store that reads its inputs from the Parquet tables in ``data_dir``."""
        return cls(spark, ParquetTables(spark, data_dir), out_dir, settings)

    def with_settings(self, settings: Settings) -> "FeatureStore":
        """Return a copy with new settings that shares the inputs, output folder and cached chart totals."""
        new_store = copy(self)
        new_store.settings, new_store.outputs = settings, {}
        return new_store

    def path(self, output_name: str) -> str:
        """Return the path of an output listed in ``OUTPUT_FOLDERS``."""
        return join_path(self.out_dir, OUTPUT_FOLDERS[output_name])

    def cohort(self) -> DataFrame:
        """Return admissions joined with patient demographics."""

        def build() -> DataFrame:
            return build_cohort(self.tables["admissions"], self.tables["patients"])

        return self._stored("cohort", build, csv_types=COHORT_TYPES)

    def labs(self) -> DataFrame:
        """Return the lab feature block in wide format."""
        panel = dict(self.settings.lab_panel)
        return self._stored(
            "labs",
            lambda: build_lab_features(self.tables["labevents"], panel),
            {"panel": panel},
        )

    def diagnoses(self) -> DataFrame:
        """Return the diagnosis feature block in wide format."""

        def build() -> DataFrame:
            tables = self.tables
            return build_diagnosis_features(
                tables["diagnoses_icd"], tables["icd10_to_icd9"], tables["icd9_to_ccs"]
            )

        return self._stored("diagnoses", build)

    def feature_map(self, via_totals: bool = False) -> DataFrame:
        """Return the mapping of chart items to features. To edit it, replace its folder with a CSV file.

        Callers that also need ``item_totals`` can set ``via_totals`` to avoid an extra scan of the chart table.
        """
        thresholds = {
            "min_pct": float(self.settings.min_coverage_pct),
            "merge_distance": self.settings.merge_distance,
        }

        def build() -> DataFrame:
            chart_df = self.item_totals if via_totals else self.tables["chartevents"]
            return build_item_feature_map(
                chart_df,
                self.tables["icustays"],
                self.tables["d_items"],
                self.encoder,
                **thresholds,
            )

        build_settings = {**thresholds, "encoder": self.settings.encoder}
        return self._stored(
            "feature_map",
            build,
            build_settings,
            _validate_feature_map,
            csv_types=FEATURE_MAP_TYPES,
            editable=True,
        )

    def map_version(self) -> str:
        """Return a version string that changes whenever the stored feature map does."""
        return get_table_version(self.spark, self.path("feature_map"))

    def icu(self) -> DataFrame:
        """Return the ICU feature block in wide format, built with the stored feature map."""
        feature_map = self.feature_map(via_totals=True)

        def build() -> DataFrame:
            return build_icu_block(
                self.item_totals, self.tables["icustays"], feature_map
            )

        return self._stored("icu", build, {"map": self.map_version()})

    def run_hospital_stage(self) -> list[DataFrame]:
        """Build the cohort, lab block and diagnosis block concurrently."""
        return run_concurrently(self.spark, [self.cohort, self.labs, self.diagnoses])

    def run_icu_stage(self) -> list[DataFrame]:
        """Build the feature map and the ICU block."""
        return [self.feature_map(via_totals=True), self.icu()]

    def blocks(self) -> Blocks:
        """Build the three feature blocks concurrently."""
        labs, diagnoses, icu = run_concurrently(
            self.spark, [self.labs, self.diagnoses, self.icu]
        )
        return {"labs": labs, "diagnoses": diagnoses, "icu": icu}

    def cohort_and_blocks(self) -> tuple[DataFrame, Blocks]:
        """Build the modelling inputs (cohort and feature blocks) concurrently."""
        cohort, blocks = run_concurrently(self.spark, [self.cohort, self.blocks])
        return cohort, blocks

    def model_settings(self) -> dict:
        """Return the settings and feature map version that, with the input data, determine a trained model."""
        return {**vars(self.settings), "feature_map": self.map_version()}

    @property
    def encoder(self) -> Encoder:
        """The configured encoder for item descriptions."""
        return resolve_encoder(self.spark, self.settings.encoder, self.tables)

    @cached_property
    def item_totals(self) -> DataFrame:
        """Totals per stay and item, shared by the feature map and ICU block so the chart table is scanned once."""
        return materialize(compute_stay_item_totals(self.tables["chartevents"]))

    def _stored(
        self,
        output_name: str,
        build: Callable[[], DataFrame],
        build_settings: Mapping | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        **options,
    ) -> DataFrame:
        if output_name not in self.outputs:
            inputs = {
                name: self.settings.input_files.get(name)
                for name in _INPUTS_BY_OUTPUT[output_name]
            }
            metadata = {
                **(build_settings or {}),
                "inputs": inputs,
                "null_tokens": sorted(set(self.settings.null_tokens)),
            }
            result = materialize_once(
                self.spark,
                self.path(output_name),
                build,
                settings=metadata,
                force=self._force,
                **options,
            )
            if validate and not result.built:
                validate(result.table)
            self.outputs[output_name] = result
        return self.outputs[output_name].table


def _validate_feature_map(feature_map: DataFrame) -> None:
    require_columns(feature_map, ["itemid", "feature_name"], "The stored feature map")
    require_unique(feature_map, "itemid", "The stored feature map")

"""Model monitoring: feature drift and performance across patient subgroups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
)

from wardlens.operators.metrics import roc_auc
from wardlens.operators.ordering import with_running_totals
from wardlens.plans.cohort import age_band
from wardlens.plans.matrix import (
    Blocks,
    rounded_feature_value,
    explode_features,
    join_feature_names,
)
from wardlens.plans.models import RiskModel
from wardlens.runtime.scratch import materialize
from wardlens.sources.schemas import LABEL_COLUMN

_PERIODS = ("history", "new")


def compute_feature_drift(
    history: DataFrame, new_admissions: DataFrame, blocks: Blocks
) -> DataFrame:
    """Compute each feature's row count and missing rate per period, and the ``distance`` between periods.

    ``distance`` is the exact Kolmogorov-Smirnov statistic over all values, after filling nulls.
    If a period is empty, its missing rate and the distance are null.
    """
    spine = history.selectExpr("hadm_id", "'history' as period").union(
        new_admissions.selectExpr("hadm_id", "'new'")
    )
    count_conditions = {f"n_{period}": col("period") == period for period in _PERIODS}
    count_conditions |= {
        f"gaps_{period}": count_conditions[f"n_{period}"] & col("value").isNull()
        for period in _PERIODS
    }
    value_counts = (
        explode_features(spine, blocks)
        .groupBy("index", rounded_feature_value().alias("level"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    history_cdf, new_cdf = (
        try_divide(f"n_{period}_running", f"n_{period}_total") for period in _PERIODS
    )
    drift_stats = (
        with_running_totals(
            value_counts, ["index"], ["level"], [f"n_{period}" for period in _PERIODS]
        )
        .groupBy("index")
        .agg(
            *[F.sum(f"n_{period}").alias(f"n_{period}") for period in _PERIODS],
            *[
                expr(
                    f"try_divide(sum(gaps_{period}), sum(n_{period})) as missing_{period}"
                )
                for period in _PERIODS
            ],
            F.max(F.abs(history_cdf - new_cdf)).alias("distance"),
        )
    )
    return join_feature_names(drift_stats, blocks, "left").fillna(
        0, [f"n_{period}" for period in _PERIODS]
    )


def evaluate_subgroups(
    model: RiskModel, cohort: DataFrame, blocks: Blocks
) -> DataFrame:
    """Compute row count, deaths, mean score and exact AUC for labelled rows, overall (``all``) and per subgroup.

    Subgroups are defined by gender, age band, admission type or insurance, with null treated as its own value.
    AUC is null for single-class subgroups.
    """
    attributes = ["all", "gender", "age_band", "admission_type", "insurance"]
    cases = cohort.filter(col(LABEL_COLUMN).isin(0, 1)).withColumns(
        {"all": lit("all"), "age_band": age_band()}
    )
    scored_df = materialize(model.score(cases, blocks, carry=attributes))
    attribute_columns = [
        col(attribute).cast("string").alias(attribute) for attribute in attributes
    ]
    subgroup_scores = scored_df.unpivot(
        ["label", "score"], attribute_columns, "attribute", "value"
    )
    subgroup_scores = subgroup_scores.withColumn(
        "subgroup", struct("attribute", "value")
    )
    subgroup_stats = subgroup_scores.groupBy("subgroup").agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_deaths"),
        avg("label").alias("observed_rate"),
        avg("score").alias("mean_score"),
    )
    auc_df = roc_auc(subgroup_scores, "label", "score", by=["subgroup"])
    return subgroup_stats.join(auc_df, "subgroup").select(
        "subgroup.*", *subgroup_stats.columns[1:], "auc"
    )

"""Vocabularies and thresholds for mapping text and numbers to labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyseq.functions import ColumnOrName, as_column
from tallyseq.functions.identifiers import clean_id

TUMOR = "TUMOR"
NORMAL = "NORMAL"
UNKNOWN = "UNKNOWN"
UP, DOWN, UNCHANGED = "UP", "DOWN", "UNCHANGED"

# Curated labels for each condition, matched in full.
TUMOR_LABELS = ("TUMOR", "CANCER", "PDAC")
NORMAL_LABELS = ("NORMAL", "ADJACENT", "HEALTHY")

# Keywords for each condition, matched as substrings of a submitter's free text.
TUMOR_KEYWORDS = ("tumor", "cancer", "pdac", "malignant")
NORMAL_KEYWORDS = ("normal", "adjacent", "healthy")

# Minimum mean TPM for each expression class.
EXPRESSION_CLASSES = {"HIGH": 100, "MEDIUM": 10, "LOW": 1, "VERY_LOW": 0}

# Minimum absolute log2 fold change for each magnitude bucket.
CHANGE_BUCKETS = {"STRONG (≥4x)": 2, "MODERATE (≥2x)": 1, "WEAK (<2x)": 0}

# Absolute log2 fold changes a gene must exceed to be reported and to be assigned a direction, respectively.
MIN_REPORTED_CHANGE = 0.1
DIRECTION_THRESHOLD = 0.5


def curated_condition(label: ColumnOrName) -> Column:
    """Map a curated label to TUMOR, NORMAL or UNKNOWN by exact match after normalisation."""
    label = clean_id(label)
    return condition_from_flags(label.isin(*TUMOR_LABELS), label.isin(*NORMAL_LABELS))


def condition_from_flags(is_tumor: Column, is_normal: Column) -> Column:
    """Derive the condition from two boolean flags. The tumour flag takes precedence."""
    return F.when(is_tumor, TUMOR).when(is_normal, NORMAL).otherwise(UNKNOWN)


def contains_any(text: ColumnOrName, keywords: tuple[str, ...]) -> Column:
    """Check whether the text contains any keyword as a substring. Keywords must be lowercase."""
    return F.lower(text).rlike("|".join(keywords))


def expression_class(mean_tpm: ColumnOrName) -> Column:
    return _label_by_threshold(as_column(mean_tpm), EXPRESSION_CLASSES)


def change_bucket(log2_fold_change: ColumnOrName) -> Column:
    return _label_by_threshold(F.abs(log2_fold_change), CHANGE_BUCKETS)


def is_listed_change(log2_fold_change: ColumnOrName) -> Column:
    return F.abs(log2_fold_change) > MIN_REPORTED_CHANGE


def change_direction(log2_fold_change: ColumnOrName) -> Column:
    change = as_column(log2_fold_change)
    return (
        F.when(change > DIRECTION_THRESHOLD, UP)
        .when(change < -DIRECTION_THRESHOLD, DOWN)
        .otherwise(UNCHANGED)
    )


def _label_by_threshold(value: Column, thresholds: dict[str, float]) -> Column:
    """Return the first label whose threshold the value meets, defaulting to the last label."""
    *upper_labels, default_label = thresholds
    return F.coalesce(
        *(F.when(value >= thresholds[label], label) for label in upper_labels),
        F.lit(default_label)
    )

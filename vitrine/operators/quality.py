"""Required-field gates and outcome classification, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.product import RECORD_FIELDS, STRING_FIELDS

OUTCOMES = ("ok", "rejected", "error", "missing_page")
# Fields whose broken rows make a record an error, in the order they are checked.
BROKEN_FLAGS = (
    ("technical_details", "technical_broken"),
    ("additional_details", "additional_broken"),
    ("reviews", "reviews_broken"),
)


def _missing(field: str) -> Column:
    c = F.col(field)
    if field in STRING_FIELDS:
        return c.isNull() | (c == "")
    return c.isNull()  # an empty array passes


def missing_fields() -> Column:
    """Names of the record fields that are missing, in record order."""
    return F.array_compact(F.array(*[F.when(_missing(f), F.lit(f)) for f in RECORD_FIELDS]))


def first_missing_required(required: Column | str = "required", missing: Column | None = None) -> Column:
    """Name of the first record field (in record order) that is required and missing.

    Strings fail when NULL or ''; arrays only when NULL.  NULL when all pass.  With ``missing``, the names
    from :func:`missing_fields`, the fields are not looked at; where it is NULL, all are missing."""
    req = F.col(required) if isinstance(required, str) else required
    expr = None
    for f in RECORD_FIELDS:
        lacking = _missing(f) if missing is None else F.coalesce(F.array_contains(missing, F.lit(f)), F.lit(True))
        cond = F.array_contains(req, F.lit(f)) & lacking
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return expr


def require_fields(records: DataFrame, required: str = "required") -> DataFrame:
    """Add ``passed`` and ``reason`` (the first missing required field)."""
    reason = first_missing_required(required)
    return records.withColumn("reason", reason).withColumn("passed", F.col("reason").isNull())


def outcome(captured: Column, gate_reason: Column) -> tuple[Column, Column]:
    """(status, reason): missing_page, then rejected, then error, else ok."""
    broken = None
    for name, flag in BROKEN_FLAGS:
        cond = F.coalesce(F.col(flag), F.lit(False))
        broken = F.when(cond, F.lit(name)) if broken is None else broken.when(cond, F.lit(name))
    status = (
        F.when(~captured, F.lit("missing_page"))
        .when(gate_reason.isNotNull(), F.lit("rejected"))
        .when(broken.isNotNull(), F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    reason = F.when(~captured, F.lit(None).cast("string")).otherwise(F.coalesce(gate_reason, broken))
    return status, reason

"""Table cleaning with an audit of every row removed.

The stages run in a fixed order, which changes the answer: exact-repeat removal
comes before any text cleaning (so rows differing only in case both survive), and
the fill means are taken after de-duplication but before validation.

1. drop exact repeat rows (nulls equal, NaN equals NaN)
2. drop rows whose every column is null or NaN
3. fill gaps: rounded column means, then constants
4. trim text columns and normalise label columns
5. keep rows passing the validity rules (a null test fails)
6. cast to the target types and parse dates strictly

The same stage expressions feed :func:`clean_table`, :func:`rejected_rows` and
:func:`cleaning_audit`, so the audit always balances against the output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import fresh_name, named, normalize_label, strict_date
from ledgerflow.operators.quality import first_failure
from ledgerflow.sources.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A validity rule: ``kind`` is ``min`` (col >= lo), ``between`` (lo <= col <= hi)
    or ``not_null``. ``name`` is reported for rows that break it."""

    name: str
    column: str
    kind: str
    lo: float | None = None
    hi: float | None = None

    def failed(self) -> Column:
        c = named(self.column)
        if self.kind == "min":
            return ~(c >= self.lo)
        if self.kind == "between":
            return ~c.between(self.lo, self.hi)
        if self.kind == "not_null":
            return c.isNull()
        raise ValueError(f"unknown rule kind {self.kind!r}")


@dataclass(frozen=True)
class CleaningSpec:
    """What to fill, clean, validate and cast, as column names and parameters."""

    mean_fills: dict[str, int] = field(default_factory=dict)
    constant_fills: dict[str, str] = field(default_factory=dict)
    trimmed: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    casts: dict[str, str] = field(default_factory=dict)
    dates: dict[str, str] = field(default_factory=dict)


# The employee extract's cleaning rules.
EMPLOYEE_SPEC = CleaningSpec(
    mean_fills={"salary": 2, "age": 0},
    constant_fills={"department": "Unknown", "gender": "Unknown"},
    trimmed=("name",),
    labels=("department",),
    rules=(
        Rule("salary", "salary", "min", 0),
        Rule("age", "age", "between", 18, 80),
        Rule("emp_id", "emp_id", "not_null"),
    ),
    casts={"emp_id": "int", "age": "int", "salary": "float"},
    dates={"join_date": "yyyy-MM-dd"},
)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating-point columns."""
    col = named(c)
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with, under each column's name, its number of null rows (NaN and
    blank strings are values, not nulls). One aggregate pass over the table."""
    cols = cols or df.columns
    return df.agg(*[F.count_if(named(c).isNull()).alias(c) for c in cols])


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Stage 1: rows identical in every column count once."""
    return df.dropDuplicates()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Stage 2: remove rows where every column is null or NaN."""
    return df.filter(~all_missing(df))


def fill_values(df: DataFrame, scales: dict[str, int]) -> DataFrame:
    """One row: for each column, the mean of its present (non-null, non-NaN) values
    rounded half-to-even to ``scales[col]`` places, cast back to the column type;
    null when the column has no values."""
    aggs = []
    for c, places in scales.items():
        v = F.when(~missing(df, c), named(c).cast("double"))
        aggs.append(F.bround(F.avg(v), places).cast(df.schema[c].dataType).alias(c))
    return df.agg(*aggs)


def impute_mean(df: DataFrame, scales: dict[str, int]) -> DataFrame:
    """Stage 3a: fill null (and NaN) cells with the rounded column mean.

    The means come from one aggregate over ``df``, run once; the resulting values
    (one per column) go into the plan as typed literals, so later filters that
    Spark pushes below this step cannot copy the aggregate into themselves."""
    if not scales:
        return df
    fills = fill_values(df, scales).first()
    return df.select(*[
        F.when(missing(df, c), F.lit(fills[c]).cast(df.schema[c].dataType)).otherwise(named(c)).alias(c)
        if c in scales else named(c)
        for c in df.columns])


def fill_constants(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Stage 3b: fill null cells with constants."""
    out = df
    for c, v in values.items():
        out = out.withColumn(c, F.coalesce(named(c), F.lit(v)))
    return out


def all_missing(df: DataFrame) -> Column:
    """True when every column of the row is null (or NaN)."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & missing(df, c)
    return cond


def failed_rule(spec: CleaningSpec) -> Column:
    """Name of the first validity rule of ``spec`` the row breaks, or null."""
    return first_failure([(r.name, r.failed()) for r in spec.rules])


def clean_text(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Stage 4: trim spaces from text columns, normalise label columns."""
    out = df
    for c in spec.trimmed:
        out = out.withColumn(c, F.trim(named(c)))
    for c in spec.labels:
        out = out.withColumn(c, normalize_label(named(c)))
    return out


def cast_columns(df: DataFrame, types: dict[str, str], dates: dict[str, str] | None = None,
                 strict: bool = True) -> DataFrame:
    """Stage 6: cast to target types; parse date columns (null unless well formed).
    ``strict=False`` turns failing casts into nulls instead of errors."""
    out = df
    for c, t in types.items():
        out = out.withColumn(c, named(c).cast(t) if strict else named(c).try_cast(t))
    for c, fmt in (dates or {}).items():
        out = out.withColumn(c, strict_date(named(c), fmt))
    return out


def prepared_rows(df: DataFrame, spec: CleaningSpec, flag: str = "_reason") -> DataFrame:
    """Stages 1 to 4, with column ``flag`` holding the first rule each row breaks. The
    distinct rows are computed once, for the means and for the result."""
    staged = materialize(drop_empty_rows(drop_duplicates(df)))
    filled = fill_constants(impute_mean(staged, spec.mean_fills), spec.constant_fills)
    cleaned = clean_text(filled, spec)
    return cleaned.withColumn(flag, failed_rule(spec))


def clean_table(df: DataFrame, spec: CleaningSpec = EMPLOYEE_SPEC) -> DataFrame:
    """All six stages: the typed rows that pass validation."""
    flag = fresh_name(df.columns, "_reason")
    kept = prepared_rows(df, spec, flag).filter(named(flag).isNull()).drop(flag)
    return cast_columns(kept, spec.casts, spec.dates)


def rejected_rows(df: DataFrame, spec: CleaningSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Rows removed by the validity rules, as they stand after stages 1 to 4, with
    ``reason``: the first rule each breaks."""
    flag = fresh_name(df.columns, "_reason")
    return (prepared_rows(df, spec, flag).filter(named(flag).isNotNull())
            .withColumnRenamed(flag, "reason"))


def cleaning_audit(df: DataFrame, spec: CleaningSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Rows removed at each stage, in one row: original_rows,
    duplicates_removed, empty_removed, invalid_removed, final_rows.

    Distinct rows are computed once with their multiplicity; each distinct row is
    flagged empty, invalid or kept, and one aggregate counts them. Empty input
    gives zeros.
    """
    cols = df.columns
    m, empty, bad = (fresh_name(cols, b) for b in ("_m", "_empty", "_bad"))
    distinct = materialize(df.groupBy(*[named(c) for c in cols]).agg(F.count(F.lit(1)).alias(m)))
    flagged = distinct.withColumn(empty, all_missing(df))
    non_empty = flagged.filter(~named(empty)).drop(m, empty)
    filled = clean_text(fill_constants(impute_mean(non_empty, spec.mean_fills), spec.constant_fills), spec)
    invalid = filled.select(failed_rule(spec).isNotNull().alias(bad))
    zero = F.lit(0).cast("long")
    stage12 = flagged.agg(
        F.coalesce(F.sum(named(m)), zero).alias("original_rows"),
        F.coalesce(F.sum(named(m) - 1), zero).alias("duplicates_removed"),
        F.count_if(named(empty)).alias("empty_removed"),
    )
    stage5 = invalid.agg(
        F.count_if(named(bad)).alias("invalid_removed"),
        F.count_if(~named(bad)).alias("final_rows"),
    )
    s5 = stage5.select(F.struct("invalid_removed", "final_rows")).scalar()
    return stage12.withColumn("_s5", s5).select(
        "original_rows", "duplicates_removed", "empty_removed",
        F.col("_s5.invalid_removed").alias("invalid_removed"), F.col("_s5.final_rows").alias("final_rows"),
    )


def distinct_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keys that carry more than one distinct row, with the number of distinct rows
    and the first and last non-null ``version`` among them."""
    distinct = df.filter(F.col(key).isNotNull()).dropDuplicates()
    return (distinct.groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(version).alias("first_extract"),
                 F.max(version).alias("last_extract"))
            .filter(F.col("versions") >= 2))


def department_label_map(df: DataFrame, col: str = "department", fill: str = "Unknown") -> DataFrame:
    """Each raw label value (null included) with its normalised label and row count."""
    counts = df.groupBy(F.col(col).alias("raw_department")).agg(F.count(F.lit(1)).alias("rows"))
    norm = F.when(F.col("raw_department").isNull(), F.lit(fill)).otherwise(normalize_label("raw_department"))
    return counts.select("raw_department", norm.alias("department"), "rows")

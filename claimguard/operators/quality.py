"""Code validation against catalogues, and table profiling.

Catalogue checks join claim code occurrences to the distinct normalised
catalogue codes. A code catalogue has a fixed size (tens of thousands of
codes), so its distinct codes are broadcast to the occurrence scan; the
occurrences themselves are never shuffled for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from claimguard.functions.codes import normalize_code, strip_space



def normalized_codes(df: DataFrame, cols: list[str], name: str = "code") -> DataFrame:
    """Adds the normalised form of ``cols`` (null becomes '')."""
    return df.withColumns({f"{c}_{name}": normalize_code(c) for c in cols})


def unpivot_codes(df: DataFrame, cols: list[str], id_col: str = "ClaimID", name: str = "code") -> DataFrame:
    """One row per (claim, slot) with the slot's normalised code; empty slots
    are kept as ''. Slots are numbered from 1 in the order of ``cols``."""
    entries = [F.struct(F.lit(i).alias("slot"), normalize_code(c).alias(name)) for i, c in enumerate(cols, start=1)]
    return df.select(id_col, F.inline(F.array(*entries)))


def catalog_codes(catalog: DataFrame, code_col: str) -> DataFrame:
    """The distinct normalised codes of a catalogue, as column ``code``."""
    return catalog.select(normalize_code(code_col).alias("code")).distinct()


def catalog_lookup(catalog: DataFrame, code_col: str, codes: DataFrame, codes_col: str = "code") -> DataFrame:
    """Catalogue rows (unchanged) whose normalised code occurs in ``codes``."""
    wanted = codes.select(F.col(codes_col).alias("_code")).distinct()
    keyed = catalog.withColumn("_code", normalize_code(code_col))
    return keyed.join(wanted, "_code", "left_semi").drop("_code")


def validate_codes(occurrences: DataFrame, catalog: DataFrame, code_col: str, occ_col: str = "code") -> DataFrame:
    """Marks each occurrence ``both`` (in the catalogue) or ``left_only``.

    Duplicate catalogue codes never multiply rows: the catalogue is reduced
    to its distinct codes first.
    """
    known = catalog_codes(catalog, code_col).select(F.col("code").alias("_kcode"), F.lit(True).alias("_known"))
    joined = occurrences.join(known, F.col(occ_col) == F.col("_kcode"), "left").drop("_kcode")
    return joined.withColumn(
        "status", F.when(F.col("_known"), F.lit("both")).otherwise(F.lit("left_only"))
    ).drop("_known")


def invalid_codes(validated: DataFrame, occ_col: str = "code") -> DataFrame:
    """Distinct codes not in the catalogue, with their occurrence counts."""
    return (
        validated.filter(F.col("status") == "left_only")
        .groupBy(F.col(occ_col).alias("code"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_invalid_codes(invalid: DataFrame, k: int = 10, skip_blank: bool = True) -> DataFrame:
    """The k most frequent invalid codes, ties by code; ``rank`` 1..k.

    A top-k: Spark plans it as a per-partition top-k followed by a merge of
    k rows per partition, never a full sort.
    """
    rows = invalid.filter(F.col("code") != "") if skip_blank else invalid
    top = rows.orderBy(F.col("occurrences").desc(), F.col("code").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "code", "occurrences"
    )


def _rank_window():
    from pyspark.sql import Window

    # Applied to at most k rows after the limit.
    return Window.orderBy(F.col("occurrences").desc(), F.col("code").asc())


def code_validation_report(claims: DataFrame, dx_catalog: DataFrame, proc_catalog: DataFrame,
                           dx_cols: list[str], proc_cols: list[str],
                           dx_code_col: str = "diagnosis_code", proc_code_col: str = "procedure_code",
                           skip_blank: bool = False) -> DataFrame:
    """Valid and invalid diagnosis and procedure occurrences, and the number
    of distinct normalised codes in each catalogue; one row.

    Both kinds of occurrence are checked in one scan of the claims against
    one broadcast table of (kind, code); empty occurrences count as invalid
    unless ``skip_blank``.
    """
    dx = unpivot_codes(claims, dx_cols).withColumn("kind", F.lit("dx"))
    pr = unpivot_codes(claims, proc_cols).withColumn("kind", F.lit("proc"))
    occ = dx.unionByName(pr)
    if skip_blank:
        occ = occ.filter(F.col("code") != "")
    known = (
        catalog_codes(dx_catalog, dx_code_col).withColumn("kind", F.lit("dx"))
        .unionByName(catalog_codes(proc_catalog, proc_code_col).withColumn("kind", F.lit("proc")))
        .select(F.col("kind").alias("_kind"), F.col("code").alias("_kcode"), F.lit(True).alias("_known"))
    )
    checked = occ.join(known, (F.col("kind") == F.col("_kind")) & (F.col("code") == F.col("_kcode")), "left")
    is_dx, ok = F.col("kind") == "dx", F.coalesce(F.col("_known"), F.lit(False))
    return checked.agg(
        F.count_if(is_dx & ok).alias("valid_diagnoses"),
        F.count_if(is_dx & ~ok).alias("invalid_diagnoses"),
        F.count_if(~is_dx & ok).alias("valid_procedures"),
        F.count_if(~is_dx & ~ok).alias("invalid_procedures"),
    ).select(
        "*",
        known.select(F.count_if(F.col("_kind") == "dx")).scalar().alias("diagnosis_catalog_codes"),
        known.select(F.count_if(F.col("_kind") == "proc")).scalar().alias("procedure_catalog_codes"),
    )


def raw_code_map(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct raw code texts (null included) of ``cols`` with their
    normalised form and number of cells."""
    cells = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_code"))
    return cells.groupBy("raw_code").agg(F.count(F.lit(1)).alias("occurrences")).select(
        "raw_code", normalize_code("raw_code").alias("code"), "occurrences"
    )


def null_profile(df: DataFrame, table: str | None = None) -> DataFrame:
    """Null cells per column, listing only columns that have any, in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = wide.unpivot("_rows", df.columns, "column_name", "nulls").filter(F.col("nulls") > 0)
    out = long.select(
        *( [F.lit(table).alias("table")] if table is not None else [] ),
        "column_name", "nulls", F.col("_rows").alias("rows"),
        (F.col("nulls") / F.col("_rows")).alias("share"),
    )
    return out


def _as_text(c, type_name: str):
    """Value as text: whole doubles as ``36000.0`` at any magnitude below
    1e15 (Spark's own cast switches to ``3.6E7`` from 1e7 on), other
    doubles in their shortest round-trip form, integers without decimals."""
    if type_name in ("double", "float"):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        return F.when(whole, F.concat(c.cast("bigint").cast("string"), F.lit(".0"))).otherwise(c.cast("string"))
    return c.cast("string")


def codebook(df: DataFrame, n: int = 10) -> DataFrame:
    """Per column, in file order: distinct non-null values and the n smallest
    of them in the column's own order, as text.

    Distinct values per column are counted after a (column, value)
    aggregation, and the n smallest are kept per column by a ranked window
    that Spark plans as a per-group limit, so no column's values are ever
    collected whole.
    """
    from pyspark.sql import Window

    typed = []
    for pos, f in enumerate(df.schema.fields, start=1):
        numeric = f.dataType.typeName() in ("integer", "long", "short", "byte", "double", "float")
        typed.append(F.struct(
            F.lit(pos).alias("position"),
            F.lit(f.name).alias("column_name"),
            (F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            _as_text(F.col(f.name), f.dataType.typeName()).alias("txt"),
        ))
    cells = df.select(F.inline(F.array(*typed))).filter(F.col("txt").isNotNull())
    distinct = cells.select("position", "column_name", "num", "txt").distinct()
    counts = distinct.groupBy("position", "column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    w = Window.partitionBy("position").orderBy(F.col("num").asc(), F.col("txt").asc())
    first = distinct.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    examples = first.groupBy("position").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "txt"))), lambda s: s["txt"]).alias("examples")
    )
    names = df.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(df.schema.fields, start=1)], "position int, column_name string"
    )
    return (
        names.join(counts.drop("column_name"), "position", "left")
        .join(examples, "position", "left")
        .select("position", "column_name",
                F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))
    )


def table_profile(merged: DataFrame) -> DataFrame:
    """Size, distinct providers, claims and patients, and fraud counts; one row."""
    distinct = lambda c: merged.select(c).distinct().select(F.count(c)).scalar()  # together they would copy every row
    return merged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(merged.columns)).cast("bigint").alias("columns"),
        F.count_if(F.col("kind") == "in").alias("inpatient_claims"),
        F.count_if(F.col("PotentialFraud") == 1).alias("fraud_claims"),
        F.count_if(F.col("PotentialFraud").isNull()).alias("unlabelled_claims"),
    ).select("rows", "columns", distinct("Provider").alias("providers"), distinct("ClaimID").alias("claims"),
             distinct("BeneID").alias("patients"), "inpatient_claims", "fraud_claims", "unlabelled_claims")


def duplicate_claims_report(raw: DataFrame, table: str) -> DataFrame:
    """Rows, claims, exact re-sends, corrected claims and claims whose amount
    changed between the earliest and the latest version; one row.

    One aggregation per ClaimID (partially aggregated), then one global sum.
    """
    per_claim = raw.groupBy("ClaimID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("received_at").alias("versions"),
        F.min_by(F.struct(F.col("InscClaimAmtReimbursed").alias("a")), F.col("received_at")).alias("first"),
        F.max_by(F.struct(F.col("InscClaimAmtReimbursed").alias("a")), F.col("received_at")).alias("last"),
    )
    changed = ~F.col("first.a").eqNullSafe(F.col("last.a"))
    return per_claim.agg(
        F.lit(table).alias("table"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("claims"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_copies"),
        F.count_if(F.col("versions") > 1).alias("corrected_claims"),
        F.count_if((F.col("versions") > 1) & changed).alias("changed_amount_claims"),
    )


# A provider ID: "PRV" and five digits.
PROVIDER_ID_PATTERN = r"\APRV[0-9]{5}\z"


def validate_provider_ids(df: DataFrame, col: str = "Provider") -> DataFrame:
    """Per distinct raw ID: trimmed upper-case form, whether it is well formed,
    and how many rows hold it."""
    counts = df.groupBy(F.col(col).alias("raw_id")).agg(F.count(F.lit(1)).alias("occurrences"))
    trimmed = F.upper(strip_space("raw_id"))
    return counts.select(
        "raw_id", trimmed.alias("trimmed"),
        F.coalesce(trimmed.rlike(PROVIDER_ID_PATTERN), F.lit(False)).alias("valid"), "occurrences",
    )

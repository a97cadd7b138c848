"""Tables as they were known at past dates, from records that carry the time
of their arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def midnight(date: str) -> Column:
    """The first moment of a day in UTC."""
    return F.lit(f"{date} 00:00:00 UTC").cast("timestamp")


def with_replacement(records: DataFrame, key: str = "ClaimID", version: str = "received_at") -> DataFrame:
    """Adds ``replaced_at``, the arrival of each record's next version (null: it is
    the newest). Exact copies replace each other at once."""
    return records.withColumn("replaced_at", F.lead(version).over(Window.partitionBy(key).orderBy(version)))


def known_at(records: DataFrame, date: str, version: str = "received_at") -> DataFrame:
    """Of records ``with_replacement``, the newest of each key that had arrived before a date."""
    return records.filter((F.col(version) < midnight(date)) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= midnight(date))))


def totals_as_known(records: DataFrame, dates: list[str]) -> DataFrame:
    """Per date and provider: claims, inpatient claims, distinct patients and
    money by the records that had arrived before the date.

    Takes every version of every claim (``kind``, ``ClaimID``, ``received_at``,
    ``Provider``, ``BeneID``, ``InscClaimAmtReimbursed``). A version counts from the first date
    after its arrival until a newer one takes its place, so each adds to one
    date's change and takes from another's; running sums of the changes give
    the totals. Work and shuffles therefore follow the records, not records
    times dates, and a provider with very many claims is summed by patient
    first. Exact copies are versions that are replaced at once.
    """
    ends = F.array(*[midnight(d) for d in dates])
    first_after = lambda at: F.size(F.filter(ends, lambda d: d <= at))  # place of the first date after ``at``
    versions = Window.partitionBy("kind", "ClaimID").orderBy("received_at")
    known = records.select("*", F.lead("received_at").over(versions).alias("_next")).select(
        "kind", "Provider", "BeneID", F.col("InscClaimAmtReimbursed").cast("decimal(20,4)").alias("amount"),
        first_after(F.col("received_at")).alias("_from"), F.when(F.col("_next").isNull(), len(dates)).otherwise(first_after(F.col("_next"))).alias("_to"))
    sides = F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("sign")))
    changes = known.filter("Provider IS NOT NULL AND _from < _to").select("*", F.inline(sides)).filter(F.col("at") < len(dates))
    by_patient = changes.groupBy("Provider", "BeneID", "at").agg(
        F.sum("sign").alias("claims"), F.sum(F.when(F.col("kind") == "in", F.col("sign")).otherwise(0)).alias("inpatient_claims"),
        F.sum(F.col("amount") * F.col("sign")).alias("reimbursed"))
    # A patient is there while any claim is.
    upto = Window.partitionBy("Provider", "BeneID").orderBy("at")
    there = F.when(F.col("BeneID").isNotNull() & (F.col("_running") > 0), 1).otherwise(0)
    patients = by_patient.select("*", F.sum("claims").over(upto).alias("_running")).select("*", there.alias("_there")).select(
        "*", (F.col("_there") - F.lag("_there", 1, 0).over(upto)).alias("patients"))
    sums = ["claims", "inpatient_claims", "patients", "reimbursed"]
    by_provider = patients.groupBy("Provider", "at").agg(*[F.sum(c).alias(c) for c in sums])
    later = by_provider.select("Provider", *sums, F.explode(F.sequence(F.col("at"), F.lit(len(dates) - 1))).alias("at"))
    totals = later.groupBy("Provider", "at").agg(*[F.sum(c).alias(c) for c in sums]).filter("claims > 0")
    as_of = F.get(F.array(*[F.lit(d).cast("date") for d in dates]), F.col("at"))
    return totals.select(as_of.alias("as_of"), "Provider", "claims", "inpatient_claims", "patients",
                         F.coalesce(F.col("reimbursed").cast("double"), F.lit(0.0)).alias("reimbursed"))


def row_digest(cols: list[str]) -> Column:
    """A hash of a row that tells a null from any value and from a null elsewhere."""
    return F.xxhash64(F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols]), *cols)


def delivery_differences(records: DataFrame, before: tuple[str, str], after: tuple[str, str], key: str = "ClaimID",
                         version: str = "received_at") -> DataFrame:
    """``key``, ``change`` and ``changed_columns`` of every row that differs
    between two deliveries. A delivery holds, per key, the newest of the records
    that arrived from its first date on and before its second one.

    Only keys, arrival times and digests of all rows are shuffled. The wide rows follow
    for keys whose digests differ, to name the columns.
    """
    cols = [c for c in records.columns if c not in (key, version)]
    within = lambda span: (F.col(version) >= midnight(span[0])) & (F.col(version) < midnight(span[1]))
    mark = F.struct(F.col(version).alias("at"), row_digest(cols).alias("digest"))
    newest = records.filter(within(before) | within(after)).groupBy(key).agg(
        F.max(F.when(within(before), mark)).alias("_a"), F.max(F.when(within(after), mark)).alias("_b"))
    differ = newest.filter(F.col("_a").isNull() | F.col("_b").isNull() | (F.col("_a.digest") != F.col("_b.digest")))
    one_sided = differ.filter("_a IS NULL OR _b IS NULL").select(
        key, F.when(F.col("_a").isNull(), "added").otherwise("removed").alias("change"), F.array().cast("array<string>").alias("changed_columns"))
    both = differ.filter("_a IS NOT NULL AND _b IS NOT NULL").select(key, F.inline(F.array(
        F.struct(F.col("_a.at").alias(version), F.lit("a").alias("_side")), F.struct(F.col("_b.at").alias(version), F.lit("b").alias("_side")))))
    row = F.struct(*cols)
    pairs = records.join(both, [key, version]).groupBy(key).agg(
        F.any_value(F.when(F.col("_side") == "a", row), True).alias("_a"), F.any_value(F.when(F.col("_side") == "b", row), True).alias("_b"))
    names = F.array_compact(F.array(*[F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in sorted(cols)]))
    return one_sided.unionByName(pairs.select(key, F.lit("changed").alias("change"), names.alias("changed_columns")))

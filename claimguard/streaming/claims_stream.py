"""Structured Streaming ingestion of arriving claim records.

Claim records of both kinds arrive as files; each job reads them with the
file stream source, tracks its progress in a checkpoint folder, and writes
through ``foreachBatch`` into tables that tolerate a batch being replayed
after a restart:

* ``ingest`` upserts every micro-batch into a keyed claims table (newest
  record per ClaimID wins, see ``KeyedClaimsTable``);
* ``maintain_provider_totals`` keeps the newest record of every claim as a
  table and adds up what each batch changes for its providers;
* ``arrival_monitor`` keeps per-arrival-day counts in Spark's checkpointed
  state store and rewrites the (small) day table after each batch.

Triggers are ``availableNow`` by default: process what has arrived, then
stop; a scheduler restarts the same job for the next arrivals.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.functions.dates import parse_iso_date
from claimguard.operators.upsert import KeyedClaimsTable
from claimguard.schemas import RAW_INPATIENT, RAW_OUTPATIENT, struct_of
from claimguard.sources.parquet import is_complete

STREAM_COLUMNS = ["kind", "ClaimID", "Provider", "BeneID", "ClaimStartDt", "ClaimEndDt",
                  "InscClaimAmtReimbursed", "DeductibleAmtPaid", "received_at"]
CLEAN_COLUMNS = [*STREAM_COLUMNS[:6], "ClaimDuration", *STREAM_COLUMNS[6:]]


def claim_record_stream(spark: SparkSession, inpatient: tuple[str, str | None], outpatient: tuple[str, str | None],
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Both claim kinds as one stream of raw records with ``kind``.

    Each source is a (folder, file name pattern or None) pair: new files
    landing in the folder (and matching the pattern) are new records.
    """
    def src(source, schema, kind):
        folder, pattern = source
        r = spark.readStream.schema(struct_of(schema))
        if pattern:
            r = r.option("pathGlobFilter", pattern)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(folder).withColumn("kind", F.lit(kind)).select(*STREAM_COLUMNS)

    return src(inpatient, RAW_INPATIENT, "in").unionByName(src(outpatient, RAW_OUTPATIENT, "out"))


def clean_records(records: DataFrame) -> DataFrame:
    """Records with dates parsed and the claim length added."""
    dated = records.withColumns({"ClaimStartDt": parse_iso_date("ClaimStartDt"), "ClaimEndDt": parse_iso_date("ClaimEndDt")})
    return dated.select(
        "kind", "ClaimID", "Provider", "BeneID", "ClaimStartDt", "ClaimEndDt",
        F.datediff("ClaimEndDt", "ClaimStartDt").alias("ClaimDuration"),
        "InscClaimAmtReimbursed", "DeductibleAmtPaid", "received_at",
    )


def usable_claims(latest: DataFrame) -> DataFrame:
    """Newest records without inpatient claims that lack a provider or an
    amount. Only the newest record decides, so they stay in the table."""
    return latest.select(*CLEAN_COLUMNS).filter(
        (F.col("kind") == "out") | (F.col("Provider").isNotNull() & F.col("InscClaimAmtReimbursed").isNotNull()))


def ingest(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
           available_now: bool = True, compact_every: int = 50):
    """Runs the ingestion query; returns the keyed claims table. Every
    ``compact_every`` micro-batches the table is compacted into a snapshot."""
    table = KeyedClaimsTable(spark, table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(clean_records(batch), batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return table, q


def day_number(ts: str = "received_at"):
    """Days since 1970-01-01 of the UTC calendar date of a timestamp."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")


def arrival_counts(stream: DataFrame, late_days: int = 91) -> DataFrame:
    """Per arrival day (UTC): records, late records and unusable end dates."""
    end = parse_iso_date("ClaimEndDt")
    day = day_number()
    late = end.isNotNull() & (day >= F.unix_date(end) + F.lit(late_days))
    return stream.groupBy(day.alias("day_n")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.count_if(end.isNull()).alias("bad_end_dates"),
    )


def arrival_monitor(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True):
    """Runs the per-day monitor with checkpointed state; each batch rewrites
    the day table (one row per day seen) under its batch id."""
    counts = arrival_counts(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.date_from_unix_date("day_n").alias("day"), "records", "late_records", "bad_end_dates") \
            .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    w = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def committed(spark: SparkSession, path: str, prefix: str = "batch=") -> list[int]:
    """Numbers of the finished folders ``<prefix><number>`` under ``path``, in order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and is_complete(spark, f"{path}/{n}"))


def latest_batch_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The output of the highest committed batch under ``path`` (below ``before``)."""
    done = [n for n in committed(spark, path) if before is None or n < before]
    return spark.read.parquet(f"{path}/batch={done[-1]}") if done else None


_CHANGE = "Provider string, inpatient boolean, amount double, at long, sign int"


_CLAIM = "ClaimID string, record struct<at:long,Provider:string,inpatient:boolean,amount:double>"


def _claims(spark: SparkSession, path: str, upto: int) -> DataFrame:
    """``ClaimID`` and ``record`` of the claims up to a batch: the last summary
    before its end and the newest records of each batch since."""
    sums = [n for n in committed(spark, f"{path}/newest") if n <= upto][-1:]
    later = [n for n in committed(spark, f"{path}/claims") if n <= upto and (not sums or n > sums[0])]
    folders = [f"{path}/newest/batch={n}" for n in sums] + [f"{path}/claims/batch={n}" for n in later]
    return spark.read.schema(_CLAIM).parquet(*folders) if folders else spark.createDataFrame([], _CLAIM)


def claim_changes(new: DataFrame, before: DataFrame) -> DataFrame:
    """What new records change: one that is newer than all of its claim ``before``
    takes back what the old one added to its provider and adds its own part."""
    sides = before.join(new.select("ClaimID"), "ClaimID", "left_semi").select("ClaimID", F.col("record").alias("old"), F.lit(None).alias("new")).unionByName(
        new.select("ClaimID", F.lit(None).alias("old"), F.col("record").alias("new")))
    newer = sides.groupBy("ClaimID").agg(F.max("old").alias("old"), F.max("new").alias("new")).filter("old IS NULL OR new.at > old.at")
    signed = newer.select(F.inline(F.array(F.struct(F.col("old").alias("record"), F.lit(-1).alias("sign")), F.struct(F.col("new").alias("record"), F.lit(1).alias("sign")))))
    return signed.filter("record IS NOT NULL").select("record.Provider", "record.inpatient", "record.amount", "record.at", "sign")


def _ledger(spark: SparkSession, path: str, upto: int) -> DataFrame:
    """Arrival times of the records that count (``n`` of them) up to a batch:
    the last summary before it and the changes since."""
    sums = [n for n in committed(spark, f"{path}/arrivals") if n <= upto][-1:]
    later = [n for n in committed(spark, f"{path}/changes") if n <= upto and (not sums or n > sums[0])]
    parts = [spark.read.parquet(f"{path}/arrivals/batch={n}") for n in sums]
    if later:
        parts.append(spark.read.schema(_CHANGE).parquet(*[f"{path}/changes/batch={n}" for n in later]).select("Provider", "at", F.col("sign").cast("bigint").alias("n")))
    return functools.reduce(DataFrame.unionByName, parts).groupBy("Provider", "at").agg(F.sum("n").alias("n")).filter("n > 0")


def maintain_provider_totals(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
                             available_now: bool = True, compact_every: int = 50):
    """Runs the totals query. Each micro-batch writes the newest record of each of
    its claims and looks up what was known of them before. That gives the
    changes of their providers, which are added to the totals (one row for each
    provider) under the batch's id. A replayed batch reads only what earlier ones
    wrote, so it gives the same changes and totals.

    Sums can be taken back, the latest arrival cannot. Where a provider loses the
    claim that arrived last, the next one is looked up in the changes so far. These and
    the claims are summed up every ``compact_every`` batches.
    """
    records = stream.select("ClaimID", "Provider", (F.col("kind") == "in").alias("inpatient"), F.col("InscClaimAmtReimbursed").alias("amount"),
                            F.unix_micros("received_at").alias("at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        record = F.struct("at", "Provider", "inpatient", "amount")
        batch.groupBy("ClaimID").agg(F.max(record).alias("record")).write.mode("overwrite").parquet(f"{path}/claims/batch={batch_id}")
        arrived = spark.read.schema(_CLAIM).parquet(f"{path}/claims/batch={batch_id}")
        claim_changes(arrived, _claims(spark, path, batch_id - 1)).write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
        new = spark.read.schema(_CHANGE).parquet(f"{path}/changes/batch={batch_id}").filter("Provider IS NOT NULL").select(
            "Provider", F.col("sign").cast("bigint").alias("claims"), F.when(F.col("inpatient"), F.col("sign")).otherwise(0).cast("bigint").alias("inpatient_claims"),
            (F.col("amount").cast("decimal(20,4)") * F.col("sign")).cast("decimal(38,4)").alias("reimbursed"),
            F.when(F.col("sign") > 0, F.col("at")).alias("last"), F.when(F.col("sign") < 0, F.col("at")).alias("gone"))
        before = latest_batch_table(spark, f"{path}/totals", before=batch_id)
        both = new if before is None else before.withColumn("gone", F.lit(None).cast("bigint")).unionByName(new)
        totals = both.groupBy("Provider").agg(
            F.sum("claims").alias("claims"), F.sum("inpatient_claims").alias("inpatient_claims"), F.sum("reimbursed").cast("decimal(38,4)").alias("reimbursed"),
            F.max("last").alias("last"), F.max("gone").alias("gone")).filter("claims > 0")
        lost = totals.filter("gone >= last").select("Provider")
        if not lost.isEmpty():
            found = _ledger(spark, path, batch_id).join(lost, "Provider", "left_semi").groupBy("Provider").agg(F.max("at").alias("found"))
            totals = totals.join(found, "Provider", "left").withColumn("last", F.coalesce("found", "last")).drop("found")
        totals.drop("gone").write.mode("overwrite").parquet(f"{path}/totals/batch={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            _ledger(spark, path, batch_id).write.mode("overwrite").parquet(f"{path}/arrivals/batch={batch_id}")
            _claims(spark, path, batch_id).groupBy("ClaimID").agg(F.max("record").alias("record")).write.mode("overwrite").parquet(f"{path}/newest/batch={batch_id}")

    w = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def current_provider_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """The totals after the last committed micro-batch."""
    totals = latest_batch_table(spark, f"{path}/totals")
    return None if totals is None else totals.select(
        "Provider", "claims", "inpatient_claims", F.coalesce(F.col("reimbursed").cast("double"), F.lit(0.0)).alias("reimbursed"),
        F.timestamp_micros("last").alias("last_received_at"))

"""Jobs that start from delivered files: CSV claims, code catalogues and
the feature dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.functions.codes import normalize_code
from claimguard.operators import cleaning, merging
from claimguard.schemas import RAW_TABLES
from claimguard.session import partitions_for
from claimguard.sources.csv import code_catalog_scan, csv_multifile_scan, csv_sink, json_dictionary_scan
from claimguard.sources.parquet import write_table

CLEANERS = {
    "inpatient": cleaning.clean_inpatient, "outpatient": cleaning.clean_outpatient,
    "beneficiary": cleaning.clean_beneficiary, "provider_labels": cleaning.clean_labels}


def csv_to_merged_claims(spark: SparkSession, delivery: str, stages: str) -> DataFrame:
    """Merged claims from headed CSV files in ``<delivery>/<table>``.

    Each table is cleaned, handed over as compressed CSV in ``<stages>/<table>`` and
    loaded again with its types. Claims meet their patients in as many partitions as
    the delivery needs."""
    loaded = {}
    with partitions_for(spark, [f"{delivery}/{name}" for name in CLEANERS]) as partitions:
        for name, clean in CLEANERS.items():
            table = clean(csv_multifile_scan(spark, f"{delivery}/{name}", dict(RAW_TABLES[name])))
            csv_sink(table, f"{stages}/{name}", compression="gzip")
            again = csv_multifile_scan(spark, f"{stages}/{name}", {f.name: f.dataType for f in table.schema.fields})
            loaded[name] = again.select(table.columns)
    loaded["beneficiary"] = loaded["beneficiary"].repartition(partitions, "BeneID").hint("merge")
    return merging.merge_claims(*loaded.values())


def import_reference_files(spark: SparkSession, diagnoses: str, procedures: str, dictionary: str, out: str) -> DataFrame:
    """One lookup table of both code catalogues (the first in Latin-1) and the
    feature dictionary, one JSON object of names to descriptions."""
    tables = [code_catalog_scan(spark, path, f"{kind}_code", encoding).select(
        F.lit(kind).alias("kind"), F.col(f"{kind}_code").alias("name"), normalize_code(f"{kind}_code").alias("code"),
        "short_description", "long_description")
        for kind, path, encoding in (("diagnosis", diagnoses, "ISO-8859-1"), ("procedure", procedures, "UTF-8"))]
    none = F.lit(None).cast("string")
    words = json_dictionary_scan(spark, dictionary).select(
        F.lit("feature").alias("kind"), F.col("feature_name").alias("name"), none.alias("code"), none.alias("short_description"),
        F.col("description").alias("long_description"))
    return write_table(tables[0].unionByName(tables[1]).unionByName(words), out)

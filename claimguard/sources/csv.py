"""CSV sources and sinks.

Readers take every field as text with the header and cast by column
name, because a CSV schema given to Spark is applied by position and would
silently mislabel reordered columns. Both an empty field and ``NA`` are
missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from claimguard.functions.dates import parse_iso_date

MISSING_TOKENS = ("", "NA")


# Quotes are doubled inside quoted fields, and a quoted field may hold line
# breaks; spaces around a text belong to it.
DIALECT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _read_text(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    df = spark.read.options(**DIALECT, multiLine=line_breaks, encoding=encoding, mode="PERMISSIVE").csv(path)
    return df.toDF(*[c.strip() for c in df.columns])


def _missing_to_null(c: str):
    return F.when(F.col(c).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(c))


def csv_typed_scan(spark: SparkSession, path: str | list[str], types: dict[str, T.DataType],
                   dates=(), encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """Reads CSV files with declared types by column name and parsed dates.

    Fields may hold line breaks, so one task reads a whole file. Where none does,
    ``line_breaks=False`` lets Spark split large files over tasks.

    Unlisted columns stay text. Numbers are read through double so that
    ``1.0`` becomes the integer 1; unparseable values become null.
    """
    df = _read_text(spark, path, encoding, line_breaks)
    out = []
    for c in df.columns:
        v = _missing_to_null(c)
        if c in dates:
            v = parse_iso_date(v)
        elif c in types:
            t = types[c]
            if isinstance(t, (T.IntegerType, T.LongType)):
                v = v.try_cast("double").try_cast(t)
            elif not isinstance(t, T.StringType):
                v = v.try_cast(t)
        out.append(v.alias(c))
    return df.select(out)


def csv_inferred_scan(spark: SparkSession, path: str | list[str], assume_missing: bool = False) -> DataFrame:
    """Reads CSV files inferring types; ``assume_missing`` widens integers to double."""
    df = spark.read.options(**DIALECT, multiLine=True, inferSchema=True, nullValue="NA").csv(path)
    if assume_missing:
        df = df.select([F.col(f.name).cast("double").alias(f.name)
                        if isinstance(f.dataType, (T.IntegerType, T.LongType)) else F.col(f.name)
                        for f in df.schema.fields])
    return df


def _files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The non-empty files of a folder, plain or compressed, by their header line."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    store, codecs = path.getFileSystem(conf), jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found: dict[str, list[str]] = {}
    for status in store.globStatus(jvm.org.apache.hadoop.fs.Path(path, "*.{csv,csv.gz}")):
        if status.getLen():
            codec, content = codecs.getCodec(status.getPath()), store.open(status.getPath())
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(content) if codec else content, "UTF-8"))
            header = lines.readLine()
            lines.close()
            if header is not None:
                found.setdefault(header, []).append(status.getPath().toString())
    return found


def csv_multifile_scan(spark: SparkSession, folder: str, types: dict | None = None, dates=(), line_breaks: bool = True) -> DataFrame:
    """Reads the CSV part files of a folder, matching columns by name.
    ``line_breaks`` is that of ``csv_typed_scan``.

    Spark applies one header to all files of a read, so files are read
    together by header. Empty files are skipped; no file at all is an error."""
    groups = _files_by_header(spark, folder)
    if not groups:
        raise FileNotFoundError(f"no CSV files with a header in {folder}")
    frames = [csv_typed_scan(spark, groups[h], types or {}, dates, line_breaks=line_breaks) for h in sorted(groups)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def code_catalog_scan(spark: SparkSession, path: str, code_col: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Reads a code catalogue with codes kept as text (leading zeros stay)."""
    df = _read_text(spark, path, encoding)
    if code_col not in df.columns:
        raise ValueError(f"catalogue lacks {code_col!r}")
    return df


def json_dictionary_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reads one JSON object of name to description into (feature_name, description)."""
    text = spark.read.text(path, wholetext=True)
    m = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()))
    return text.select(F.explode(m).alias("feature_name", "description"))


SINK_FORMATS = ("csv", "parquet")


def csv_sink(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite", encoding: str = "UTF-8",
             compression: str = "none") -> None:
    """Writes one headed CSV file per partition (every part has a header),
    compressed if wanted (``gzip``).

    Dates are written as ``yyyy-MM-dd`` and timestamps as ISO-8601 UTC with
    microseconds. An unknown format raises ``ValueError``.
    """
    if fmt not in SINK_FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {SINK_FORMATS}")
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
        return
    (df.write.mode(mode).options(**DIALECT, encoding=encoding, quoteAll=True, compression=compression).option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("timeZone", "UTC")
     .option("emptyValue", "").csv(path))


def csv_single_file_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One CSV file, for small results only: all rows pass through one task."""
    csv_sink(df.coalesce(1), path, "csv", mode)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads headed CSV part files with every column as text."""
    return spark.read.options(**DIALECT, multiLine=True).csv(path)

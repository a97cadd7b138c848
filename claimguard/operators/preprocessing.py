"""Preparation of provider feature tables for the classifier.

``fit_preprocessor`` learns, from training providers only, the column means
(for imputation), the population deviations after imputation (for
scaling), and one vocabulary per categorical feature. The fitted state is a
set of small Spark tables saved to and loaded from shared storage, so a
scoring job applies exactly the state learned at training time and a
provider's prepared row never depends on the other rows it is scored with.

Steps, in order: prune listed features, add ratio features, impute means,
encode categoricals, scale numerics, align the column layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from claimguard.operators.features import ratio_features
from claimguard.operators.ordering import with_rank
from claimguard.schemas import CATEGORICAL_FEATURES

# Feature-pruning presets: the default drops four weak most-frequent codes; the
# packaged preset also drops two demographic modes and the first diagnosis code.
PRUNE_PRESETS = {
    "none": [],
    "default": [
        "ClmAdmitDiagnosisCode_Most_Frequent", "ClmDiagnosisCode_2_Most_Frequent",
        "ClmDiagnosisCode_3_Most_Frequent", "AttendingPhysician_Most_Frequent",
    ],
    "packaged": [
        "ClmAdmitDiagnosisCode_Most_Frequent", "ClmDiagnosisCode_2_Most_Frequent",
        "ClmDiagnosisCode_3_Most_Frequent", "AttendingPhysician_Most_Frequent",
        "State_mode", "County_mode", "ClmDiagnosisCode_1_Most_Frequent",
    ],
}

MISSING_CATEGORY = "MISSING"

_NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def prune_features(df: DataFrame, cols) -> DataFrame:
    """Drops the listed columns that exist."""
    return df.drop(*[c for c in cols if c in df.columns])


def numeric_columns(df: DataFrame, exclude) -> list[str]:
    """Numeric columns of ``df`` in order, except ``exclude``."""
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC_TYPES) and f.name not in ex]


def impute_mean(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Fills gaps with the given means; a column without a mean gets 0.0."""
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(0.0 if m is None else float(m))) for c, m in means.items()
    })


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / population deviation; a constant column gives 0."""
    out = {}
    for c, (mean, std) in stats.items():
        centred = F.col(c) - F.lit(float(mean))
        out[c] = centred / F.lit(float(std)) if std and std > 0 else centred * F.lit(0.0)
    return df.withColumns(out)


def value_sketches(df: DataFrame, cols, k: int = 1000) -> DataFrame:
    """``feature`` and ``sketch``: a KLL quantile sketch of each column's values, all
    from one pass. Sketches of more rows can be merged in (``merged_sketches``)
    without reading the old ones again. Ranks are off by about 0.3% for the default ``k``."""
    one = df.agg(*[F.kll_sketch_agg_double(F.col(c).cast("double"), k).alias(c) for c in cols])
    return one.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in cols])))


def merged_sketches(*parts: DataFrame) -> DataFrame:
    """Sketches over the rows of all parts together."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("feature").agg(F.kll_merge_agg_double("sketch").alias("sketch"))


def clip_outliers(df: DataFrame, cols, lower: float = 0.01, upper: float = 0.99, fitted: DataFrame | None = None) -> DataFrame:
    """Caps each column at its lower and upper quantiles; missing stays missing.

    The quantiles are those of ``fitted`` (``value_sketches`` of the training rows) or,
    without it, of ``df`` itself. A column without any value stays as it is."""
    sketches = (fitted if fitted is not None else value_sketches(df, cols)).filter(F.col("feature").isin(*cols))
    filled = F.when(F.kll_sketch_get_n_double("sketch") > 0, F.col("sketch"))
    bounds = {r.feature: (r.low, r.high) for r in sketches.select(
        "feature", *[F.kll_sketch_get_quantile_double(filled, F.lit(q)).alias(n) for q, n in ((lower, "low"), (upper, "high"))]).collect()}
    clipped = {c: F.when(F.col(c).isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), F.col(c).cast("double"))))
               for c, (lo, hi) in bounds.items() if lo is not None}
    return df.withColumns(clipped)


def _category_cells(df: DataFrame, cols, key: str) -> DataFrame:
    """(key, feature, num, txt) for each non-null categorical value; numbers
    keep a numeric sort key so that 2 sorts before 10."""
    entries = []
    for c in cols:
        numeric = isinstance(df.schema[c].dataType, _NUMERIC_TYPES)
        entries.append(F.struct(
            F.lit(c).alias("feature"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            F.col(c).cast("string").alias("txt"),
        ))
    return df.select(key, F.inline(F.array(*entries))).filter(F.col("txt").isNotNull())


def fit_vocabularies(train: DataFrame, cols, key: str = "Provider") -> DataFrame:
    """Per categorical column, its distinct training values in their own
    order (numbers numerically, text in binary order) with codes from 0."""
    values = _category_cells(train, cols, key).select("feature", "num", "txt").distinct()
    ranked = with_rank(values, [F.col("feature").asc(), F.col("num").asc(), F.col("txt").asc()], "_pos")
    first = ranked.groupBy("feature").agg(F.min("_pos").alias("_first"))
    return ranked.join(F.broadcast(first), "feature").select(
        "feature", "num", "txt", (F.col("_pos") - F.col("_first")).cast("int").alias("code")
    )


def encode_categoricals(df: DataFrame, vocab: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Replaces each categorical column by its code; missing and unseen
    values get the column's vocabulary size (one past the last code)."""
    out = df
    for c, k in sizes.items():
        v = vocab.filter(F.col("feature") == c)
        numeric = isinstance(df.schema[c].dataType, _NUMERIC_TYPES) if c in df.columns else False
        match_col = "num" if numeric else "txt"
        v = v.select(F.col(match_col).alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        if c not in out.columns:
            out = out.withColumn(c, F.lit(k).cast("int"))
            continue
        left = F.col(c).cast("double") if numeric else F.col(c).cast("string")
        out = out.join(v, left == F.col(f"_v_{c}"), "left").withColumn(
            c, F.coalesce(F.col(f"_code_{c}"), F.lit(k)).cast("int")
        ).drop(f"_v_{c}", f"_code_{c}")
    return out


@dataclass
class FittedPreprocessor:
    """Fitted preparation state; apply with ``transform``."""

    categorical: list[str]
    numeric: list[str]
    means: dict[str, float | None]
    scale: dict[str, tuple[float, float]]
    sizes: dict[str, int]
    vocab: DataFrame
    prune: list[str] = field(default_factory=list)
    key: str = "Provider"
    label: str = "PotentialFraud"
    add_ratios: bool = True

    @property
    def layout(self) -> list[str]:
        """Prepared column order: codes, numeric features, key, label."""
        return [*self.categorical, *self.numeric, self.key, self.label]

    @property
    def features(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    def transform(self, df: DataFrame, scale: bool = True, passthrough=("split",)) -> DataFrame:
        """Prepares any provider feature table with the fitted state.

        Columns the table lacks are treated as missing (code k, or the mean);
        extra columns are dropped, except ``passthrough`` ones, kept last.
        """
        x = prune_features(df, self.prune)
        if self.add_ratios:
            x = ratio_features(x)
        x = x.withColumns({c: F.lit(None).cast("double") for c in self.numeric if c not in x.columns})
        x = impute_mean(x, self.means)
        x = encode_categoricals(x, self.vocab, self.sizes)
        if scale:
            x = standard_scale(x, self.scale)
        lead = [c for c in [self.key, self.label] if c in x.columns]
        extra = [c for c in passthrough if c in x.columns]
        return x.select(*self.features, *lead, *extra)

    def fill_for(self, column: str) -> str | None:
        """How a missing layout column is filled: ``code k``, ``mean`` or nothing."""
        if column in self.sizes:
            return f"code {self.sizes[column]}"
        if column in self.means:
            return "mean"
        return None

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the fitted state as three small Parquet tables."""
        rows = (
            [(i, c, "categorical", None, None, self.sizes[c]) for i, c in enumerate(self.categorical)]
            + [(len(self.categorical) + i, c, "numeric", self.means[c], self.scale[c][1], None)
               for i, c in enumerate(self.numeric)]
            + [(10_000, self.key, "key", None, None, None), (10_001, self.label, "label", None, None, None)]
            + [(20_000 + i, c, "prune", None, None, None) for i, c in enumerate(self.prune)]
        )
        schema = "position int, column string, role string, mean double, std double, size int"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/layout")
        self.vocab.write.mode("overwrite").parquet(f"{path}/vocab")
        spark.createDataFrame([(self.add_ratios,)], "add_ratios boolean").write.mode("overwrite").parquet(
            f"{path}/options"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedPreprocessor":
        """Reads a saved state (the layout holds one row per column)."""
        rows = sorted(spark.read.parquet(f"{path}/layout").collect(), key=lambda r: r.position)
        cat = [r.column for r in rows if r.role == "categorical"]
        num = [r for r in rows if r.role == "numeric"]
        key = next(r.column for r in rows if r.role == "key")
        label = next(r.column for r in rows if r.role == "label")
        prune = [r.column for r in rows if r.role == "prune"]
        add_ratios = spark.read.parquet(f"{path}/options").first().add_ratios
        return cls(
            categorical=cat,
            numeric=[r.column for r in num],
            means={r.column: r.mean for r in num},
            scale={r.column: ((0.0 if r.mean is None else r.mean), (r.std or 0.0)) for r in num},
            sizes={r.column: r.size for r in rows if r.role == "categorical"},
            vocab=spark.read.parquet(f"{path}/vocab"),
            prune=prune, key=key, label=label, add_ratios=add_ratios,
        )


def fit_preprocessor(train: DataFrame, prune="default", categorical=tuple(CATEGORICAL_FEATURES),
                     key: str = "Provider", label: str = "PotentialFraud", add_ratios: bool = True,
                     exclude=("split", "fold")) -> FittedPreprocessor:
    """Fits imputation, encoding and scaling on training providers.

    Statistics are two one-row aggregations (means, then deviations after
    imputation); vocabularies are a distributed distinct and rank.
    """
    drop = PRUNE_PRESETS[prune] if isinstance(prune, str) else list(prune)
    x = prune_features(train, drop)
    if add_ratios:
        x = ratio_features(x)
    cats = [c for c in categorical if c in x.columns]
    nums = numeric_columns(x, [key, label, *cats, *exclude])
    mean_row = x.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in nums]).first()
    means = {c: mean_row[c] for c in nums}
    imputed = impute_mean(x, means)
    std_row = imputed.agg(*[F.stddev_pop(c).alias(c) for c in nums]).first()
    scale = {c: ((0.0 if means[c] is None else means[c]), (std_row[c] or 0.0)) for c in nums}
    vocab = fit_vocabularies(x, cats, key)
    counted = {r.feature: r.n for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {c: int(counted.get(c, 0)) for c in cats}
    return FittedPreprocessor(cats, nums, means, scale, sizes, vocab, drop, key, label, add_ratios)


def align_report(fitted: FittedPreprocessor, scored_columns: list[str], spark: SparkSession) -> DataFrame:
    """One row per column in the fitted layout or the scored table: whether
    it is in each, its 1-based layout position, and how a missing layout
    column is filled."""
    layout = fitted.layout
    names = layout + [c for c in scored_columns if c not in set(layout)]
    present = set(scored_columns)
    rows = []
    for c in names:
        pos = layout.index(c) + 1 if c in layout else None
        fill = fitted.fill_for(c) if (pos is not None and c not in present) else None
        rows.append((c, pos is not None, c in present, pos, fill))
    schema = "column_name string, in_layout boolean, in_scored boolean, position int, fill string"
    return spark.createDataFrame(rows, schema)

"""Explanations of provider scores: top contributors, importances, values
and descriptions of the named features."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Text used when the glossary has no entry for a feature.
NO_DESCRIPTION = "No description available."


def top_contributors(df: DataFrame, feature_cols: list[str], shap_col: str = "shap", key: str = "Provider",
                     k: int = 3, prob: str = "Fraud_Probability") -> DataFrame:
    """Per row, the k features with the largest absolute contribution (ties
    to the smaller name in binary order), sign kept.

    Sorting happens inside each row's array, so there is no shuffle.
    """
    names = F.array(*[F.lit(c) for c in feature_cols])
    pairs = F.arrays_zip(names.alias("name"), F.col(shap_col).alias("value"))
    keyed = F.transform(pairs, lambda p: F.struct((-F.abs(p["value"])).alias("neg_abs"), p["name"].alias("name"),
                                                  p["value"].alias("value")))
    best = F.slice(F.array_sort(keyed), 1, k)
    out = df.withColumn("_top", best)
    cols = [key, prob]
    cols += [F.col("_top")[i]["name"].alias(f"Top{i + 1}_Feature") for i in range(k)]
    cols += [F.col("_top")[i]["value"].alias(f"Top{i + 1}_SHAP") for i in range(k)]
    cols += [(F.col(prob) * 100).alias(f"{prob}_Percent")]
    return out.select(*cols)


def shap_importance(df: DataFrame, feature_cols: list[str], shap_col: str = "shap", k: int = 20) -> DataFrame:
    """Features ranked by mean absolute contribution over rows; top k.

    One aggregation of per-feature sums in a single pass; the ranking is
    over the feature count, a fixed small number.
    """
    from pyspark.sql import Window

    sums = df.agg(*[F.avg(F.abs(F.col(shap_col)[i])).alias(c) for i, c in enumerate(feature_cols)])
    long = sums.unpivot([], feature_cols, "feature", "mean_abs")
    top = long.orderBy(F.col("mean_abs").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs")


def distinct_top_features(pred: DataFrame, k: int = 3) -> DataFrame:
    """Sorted distinct feature names per rank ('1'..'k') and over all ranks ('all')."""
    cols = [f"Top{i}_Feature" for i in range(1, k + 1)]
    long = pred.select(F.inline(F.array(*[
        F.struct(F.lit(str(i)).alias("rank_name"), F.col(c).alias("feature")) for i, c in enumerate(cols, start=1)
    ]))).filter(F.col("feature").isNotNull())
    every = long.select(F.lit("all").alias("rank_name"), "feature")
    pairs = long.unionByName(every).distinct()
    return pairs.groupBy("rank_name").agg(
        F.array_sort(F.collect_list("feature")).alias("features"),
        F.count(F.lit(1)).alias("n_features"),
    )


def attach_actual_values(pred: DataFrame, feats: DataFrame, key: str = "Provider", k: int = 3) -> DataFrame:
    """Adds ``Top{i}_ActualValue``: the provider's own value of the numeric
    column named in ``Top{i}_Feature`` (null for unknown or non-numeric names).

    One left join on the key; the lookup by name is a map built per row.
    """
    numeric = [f.name for f in feats.schema.fields
               if f.name != key and f.dataType.typeName() in ("integer", "long", "double", "float", "short")]
    fcols = feats.select(key, *[F.col(c).cast("double").alias(f"_v_{c}") for c in numeric])
    joined = pred.join(fcols, key, "left")
    lookup = F.create_map(*[x for c in numeric for x in (F.lit(c), F.col(f"_v_{c}"))])
    vals = [F.try_element_at(lookup, F.col(f"Top{i}_Feature")).alias(f"Top{i}_ActualValue") for i in range(1, k + 1)]
    return joined.select(*pred.columns, *vals)


def describe_top_features(pred: DataFrame, glossary: DataFrame, key: str = "Provider", k: int = 3,
                          default: str = NO_DESCRIPTION) -> DataFrame:
    """Adds ``Top_Descriptions``: the glossary text of each top feature, in
    order, or a fallback text. The glossary is one row per feature name (a
    fixed, small table) and is broadcast."""
    g = F.broadcast(glossary.select(F.col("feature_name"), F.col("description")))
    out = pred
    for i in range(1, k + 1):
        gi = g.select(F.col("feature_name").alias(f"_n{i}"), F.col("description").alias(f"_d{i}"))
        out = out.join(gi, F.col(f"Top{i}_Feature") == F.col(f"_n{i}"), "left").drop(f"_n{i}")
    descs = F.array(*[F.coalesce(F.col(f"_d{i}"), F.lit(default)) for i in range(1, k + 1)])
    return out.withColumn("Top_Descriptions", descs).drop(*[f"_d{i}" for i in range(1, k + 1)])

"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams, most frequent
first. A document gets a profile of its own, and its distance to a language
is the sum, over its n-grams, of how far each is out of place in the
language's list; an n-gram missing there counts as the list's whole length.
The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from claimguard.llm.text import small_batches

PROFILE_SIZE = 300
# Different texts per language, about, from which its profile is counted.
SAMPLE_DOCS = 2000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-letter n-grams; all else counts as one space."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    code = np.where(_letters()[code], code, 32)
    code = np.concatenate([[32], code, [32]])
    code = code[np.concatenate([[True], (code[1:] != 32) | (code[:-1] != 32)])]
    pair = code[:-1] << 21 | code[1:]
    return np.unique(np.concatenate([code[code != 32], pair, pair[:-1] << 21 | code[2:]]), return_counts=True)


def _top(gram: np.ndarray, count: np.ndarray) -> np.ndarray:
    return gram[np.argsort(-count, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, list[int]]:
    """Each language's n-grams, most frequent first, from ``text`` and ``lang``.

    About ``sample_docs`` different texts a language are read, chosen by a hash
    and each counted once, so that copies neither fill the sample nor leave it
    empty. Rows with a null text or language are left out, and so are languages
    without any letter.
    """
    small_batches()
    rows = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    texts = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    sizes = {r["lang"]: max(r["n"], 1) for r in rows.groupBy("lang").agg(texts).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))])
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).dropDuplicates()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist()):
                gram, n = _ngrams(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                                 ["lang", "gram", "n"])

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (sample.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", rank).filter(F.col("rank") <= PROFILE_SIZE))
    out: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "rank").collect():
        out.setdefault(r["lang"], []).append(r["gram"])
    return out


def language_of(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang``, ``score`` and ``lettered``: the nearest language,
    from 0 to 1 how well the n-grams keep their places, and whether the text
    has any letter. A null text, one without a letter, or a call without
    profiles gives ``und`` and 0. Ties go to the language whose name sorts
    first."""
    small_batches()
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *(np.array(profiles[k], dtype=np.int64) for k in langs)]))
    place = np.full((len(langs), len(known)), PROFILE_SIZE, dtype=np.int64)
    for i, k in enumerate(langs):
        place[i, np.searchsorted(known, profiles[k])] = np.arange(len(profiles[k]))

    def nearest(value: str | None) -> tuple[str, float, bool]:
        lettered = any(map(str.isalpha, value or ""))
        if not lettered or not langs:
            return UNDETERMINED, 0.0, lettered
        gram = _top(*_ngrams(value))
        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        hit = known[at] == gram
        away = np.abs(np.where(hit, place[:, at], PROFILE_SIZE) - np.arange(len(gram)))
        away = np.where(hit & (place[:, at] < PROFILE_SIZE), away, PROFILE_SIZE).sum(axis=1)
        best = int(away.argmin())
        return langs[best], 1.0 - float(away[best]) / (PROFILE_SIZE * len(gram)), True

    @F.pandas_udf("lang string, score double, lettered boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score", "lettered"])

    return predict.asNondeterministic()(text)  # so that a filter on the result does not predict again

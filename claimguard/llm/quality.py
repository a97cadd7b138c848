"""Quality rules as a ledger of bits.

Every rule is evaluated once for each document. The ledger keeps one bit for
each rule that failed and the measurements behind them. A policy is a named,
versioned choice of rules; applying it is one bitwise AND, and an ablation
counts, from the stored bits alone, what each rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from claimguard.llm.text import bind, words

# Rule name to the condition under which a document fails it, on the measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "long_or_short_words": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "repeated_passages": "5 * n_passage_words > n_words",
    "repeated_line_text": "10 * dup_line_chars > 3 * n_line_chars",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "10 * n_ellipsis_lines > 3 * n_lines",
    "words_without_letters": "5 * n_lettered_words < 4 * n_words",
}
BULLET = r"^[\x20\x09-\x0D]*[-*•‣◦–]"
ELLIPSIS = r"(\.\.\.|…)[\x20\x09-\x0D]*$"
LETTERED = r"[^\x20\x09-\x0D\p{L}]*+\p{L}[^\x20\x09-\x0D]*+"  # a word with a letter in it
BASE_RULES = ("few_words", "repeated_words")
# "v3" leaves repeated passages alone: the ablation showed that this rule by itself
# turns away good documents that hold one paragraph twice. "strict" applies it.
POLICIES = {"v1": BASE_RULES, "v2": tuple(RULES)[:6], "v3": tuple(r for r in RULES if r != "repeated_passages"), "strict": tuple(RULES)}


def mask(rules) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def _threes(hashes: Column, step: int) -> Column:
    """Hashes of each three values that lie ``step`` apart."""
    return bind(hashes, lambda w: F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2 * step, F.lit(0))),
                                              lambda x, i: F.xxhash64(x, F.get(w, i + step), F.get(w, i + 2 * step))))


def _repeated_words(windows: Column, width: int) -> Column:
    """Words that lie in a window of ``width`` words occurring twice or more.

    Windows are hashed and sorted as longs whose low bits hold the window's
    place, so equal windows become neighbours without a join or a shuffle.
    Neighbours count only if their full hashes agree.
    """
    def covered(h: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(h)))) - 1

        def places(sorted_: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                return (x.bitwiseXOR(y).bitwiseAND(F.bitwise_not(low)) == 0) & (
                    F.get(h, x.bitwiseAND(low).cast("int")) == F.get(h, y.bitwiseAND(low).cast("int")))
            return F.filter(sorted_, lambda x, i: F.coalesce(same(x, F.get(sorted_, i - 1)), F.lit(False))
                            | F.coalesce(same(x, F.get(sorted_, i + 1)), F.lit(False)))

        packed = F.transform(h, lambda x, i: x.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint")))
        at = F.sort_array(F.transform(bind(F.sort_array(packed), places), lambda x: x.bitwiseAND(low)))
        start = F.struct(F.lit(-width).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(at, start, lambda s, p: F.struct(p.alias("last"), (s.n + F.least(F.lit(width), p - s.last)).alias("n")), lambda s: s.n)

    return bind(windows, covered)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of failed rules.

    A null or empty text has no words and fails ``few_words``. Repeated rows
    give repeated results. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = _threes(F.transform("w", lambda w: F.xxhash64(w)), 1)
    chars = lambda c: F.length(F.array_join(c, "")).cast("bigint")
    lines_like = lambda pattern: F.size(F.filter("lines", lambda line: line.rlike(pattern))).cast("bigint")
    parts = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("w"), lines.alias("lines"))
    measured = parts.select("*", windows.alias("windows"), F.array_distinct("lines").alias("different")).withColumn(
        "n_repeat_words", _repeated_words(F.col("windows"), 3)).select(
        "doc_id", F.size("w").cast("bigint").alias("n_words"), chars("w").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size("different")).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").cast("bigint").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        # Two equal windows of nine words hold at least ten words in repeated windows of three.
        F.when(F.col("n_repeat_words") >= 10, _repeated_words(_threes(F.col("windows"), 3), 9)).otherwise(0).alias("n_passage_words"),
        chars("lines").alias("n_line_chars"), (chars("lines") - chars("different")).alias("dup_line_chars"),
        lines_like(BULLET).alias("n_bullet_lines"), lines_like(ELLIPSIS).alias("n_ellipsis_lines"),
        F.regexp_count("text", F.lit(LETTERED)).cast("bigint").alias("n_lettered_words"))
    bits = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", bits.cast("bigint"))


def fails(policy_rules) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy_rules))) != 0


def sole_rule(policy_rules) -> Column:
    """The rule of a policy without which a ledger row would pass it; null where
    none or several failed."""
    seen = F.col("failed").bitwiseAND(F.lit(mask(policy_rules)))
    return F.element_at(F.create_map(*[F.lit(x) for i, r in enumerate(RULES) for x in (1 << i, r)]), seen.cast("int"))


def ablation(rows: DataFrame, policy_rules) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail
    it alone and would be kept without it."""
    seen = F.col("failed").bitwiseAND(F.lit(mask(policy_rules)))
    counts = rows.groupBy(seen.alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in policy_rules]))
    return counts.select("bits", "count", each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"))

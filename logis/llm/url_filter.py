"""Filter addresses by rules, and where no rule fits by how they are written.

Two character models of variable order are learned, one from the addresses
that the rules allow and one from those they block. An address without a rule
is judged by the difference of its log-likelihoods under both, divided by its
length. The cut is calibrated on addresses that neither model has seen.

A model predicts a character from up to ``ORDER`` characters before it. Every
order is smoothed with the next shorter one by the Witten-Bell rule: the more
different characters followed a context, the more the shorter context counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.sources.store import materialize

ORDER = 4
# One in so many distinct addresses is kept from the models, to calibrate the cut.
HELD_OUT = 5
# Scores are counted in steps of this size when the cut is chosen, up to the limit on either side.
STEP, LIMIT = 0.01, 10.0
_START, _END = "\x02", "\x03"
_UNSEEN = 1 / 256  # probability of any character before anything was counted
_CLASSES = ("allow", "block")


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def matching_rule(host: F.Column, path: F.Column, rules: Sequence[tuple[str, str]]) -> tuple[F.Column, F.Column]:
    """The longest rule that fits and its verdict, else nulls.

    A rule such as ``("block", "example.com/en/")`` fits its host and all
    subdomains when the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    return rule, verdict


def _grams(texts: DataFrame, order: int) -> DataFrame:
    """Every character of each text, and its end, with the ``order`` characters before it."""
    padded = F.concat(F.lit(_START * order), "text", F.lit(_END))
    positions = F.sequence(F.lit(1), F.char_length("text") + 1)
    return texts.select("*", F.explode(F.transform(positions, lambda i: F.substring(padded, i, F.lit(order + 1)))).alias("gram"))


def fit_models(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """For every ``gram`` the logarithm of its last character's probability when allowed over when blocked.

    ``grams`` has a row per occurrence with ``allow`` and ``block`` as 0 or 1.
    Grams that no labelled address has are smoothed from shorter contexts, so
    each gram of the table gets a value.
    """
    counted = materialize(grams.groupBy("gram").agg(*(F.sum(c).alias(c) for c in _CLASSES)))
    shorter = None
    for length in range(1, order + 2):
        level = counted.groupBy(F.expr(f"right(gram, {length})").alias("gram")).agg(*(F.sum(c).alias(c) for c in _CLASSES))
        context = F.expr("left(gram, char_length(gram) - 1)").alias("context")
        level = level.select("*", context, F.expr("right(gram, char_length(gram) - 1)").alias("tail"))
        # A context has at most one row per character of the alphabet.
        totals = level.groupBy("context").agg(
            *(F.sum(c).alias(f"{c}_n") for c in _CLASSES), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in _CLASSES)
        )
        level = level.join(totals, "context")
        if shorter is None:
            level = level.select("*", *(F.lit(_UNSEEN).alias(f"{c}_short") for c in _CLASSES))
        else:
            level = level.join(shorter, "tail")
        smoothed = [
            F.when(
                F.col(f"{c}_n") > 0,
                (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_short")) / (F.col(f"{c}_n") + F.col(f"{c}_kinds")),
            ).otherwise(F.col(f"{c}_short"))
            for c in _CLASSES
        ]
        shorter = level.select(F.col("gram").alias("tail"), *(p.alias(f"{c}_short") for p, c in zip(smoothed, _CLASSES)))
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("allow_short") / F.col("block_short")).alias("ratio"))


def calibrate(scores: DataFrame) -> float:
    """The cut on ``score`` with the fewest held-out errors, weighing both verdicts alike; 0 without both."""
    step = F.round(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "score")) / STEP).cast("int")
    rows = scores.groupBy(step.alias("step")).agg(*(F.count_if(F.col("verdict") == c) for c in _CLASSES)).collect()
    allowed, blocked = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not allowed or not blocked:
        return 0.0
    rows = sorted(rows)  # at most 2 * LIMIT / STEP + 1
    # Blocking everything below a step loses its allowed addresses and passes the blocked ones above.
    best, wrong, low = None, 1.0, rows[0][0] - 1
    for at, allow, block in [*rows, (rows[-1][0] + 1, 0, 0)]:
        if best is None or wrong < best[0] - 1e-12:
            best = (wrong, low, at)
        elif wrong <= best[0] + 1e-12:
            best = (wrong, best[1], at)
        wrong, low = wrong + allow / allowed - block / blocked, at
    return (best[1] + best[2]) / 2 * STEP


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", order: int = ORDER
) -> DataFrame:
    """Verdict on every row's address: the longest fitting rule's, else that of the models.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null when none fits),
    ``verdict`` (``allow`` or ``block``) and ``score``, positive for addresses
    written like allowed ones. A null address counts as empty text.
    """
    host, path = host_and_path(F.col(url_col))
    # The models read the whole address but for its scheme, with the host in lower case.
    rest = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://[^/?#]*", "")
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.concat(host, rest).alias("text"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("rule"), verdict.alias("verdict"))
    texts = judged.select("text", "verdict").groupBy("text").agg(F.max("verdict").alias("verdict"))
    texts = texts.withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0)
    fits = lambda c: F.coalesce((F.col("verdict") == c) & ~F.col("held_out"), F.lit(False)).cast("long").alias(c)
    grams = _grams(texts, order)
    models = fit_models(grams.select("gram", *map(fits, _CLASSES)), order)
    scores = materialize(
        grams.join(models, "gram").groupBy("text", "verdict", "held_out").agg(F.avg("ratio").alias("score"))
    )
    cut = calibrate(scores.where("held_out and verdict is not null"))
    written = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return judged.join(scores.select("text", "score"), "text").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", written).alias("verdict"), (F.col("score") - cut).alias("score")
    )

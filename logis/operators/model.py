"""Price-per-m2 prediction for a new vintage from earlier vintages' clean sales.

The model is a hierarchy of group medians (the median minimises absolute
error): a sale is predicted by the median of the most specific group that
holds at least ``k`` training sales, backing off from commune and type to
commune, then department and type, then type, then all sales. The threshold
``k`` is chosen on a held-out vintage among candidates that include the
plain commune-and-type median, then the model is refitted on every training
vintage. All medians are exact and computed by the distributed quantile
operator; predictions are joins of the sales to small per-group tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.operators.quantiles import exact_quantiles
from logis.sources.store import materialize

# Groups tried from the most specific to the least.
LEVELS: tuple[tuple[str, ...], ...] = (
    ("code_commune", "type_local"),
    ("code_commune",),
    ("departement", "type_local"),
    ("type_local",),
    (),
)


@dataclass(frozen=True)
class Candidate:
    """A backoff rule: minimum training sales needed at each level, or None to skip it."""

    name: str
    minimum: tuple[int | None, ...]


# The plain rule: the commune-and-type median when it exists, else the type median.
BASELINE = Candidate("commune_type_else_type", (1, None, None, 1, 1))
CANDIDATES = (BASELINE,) + tuple(
    Candidate(f"backoff_{k}", (k, k, k, 1, 1)) for k in (2, 3, 5, 8, 12, 20)
)


def _level_key(level: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in level]) if level else F.array().cast("array<string>")


def _attach(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add, per level ``i``, the training median ``_m{i}`` and count ``_n{i}`` of the sale's group.

    Training sales are stacked once per level and all group medians come
    from one quantile pass; the per-group table is small and joined to the
    sales level by level.
    """
    stacked = train.select(
        "prix_m2",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_lvl"), _level_key(level).alias("_key"))
                    for i, level in enumerate(LEVELS)
                ]
            )
        ).alias("_g"),
    ).select("prix_m2", "_g._lvl", "_g._key")
    medians = exact_quantiles(stacked, ["_lvl", "_key"], "prix_m2", {"_m": 0.5}, count_name="_n")
    medians = materialize(medians)
    out = test
    for i, level in enumerate(LEVELS):
        med = medians.where(F.col("_lvl") == i).select(
            F.col("_key").alias(f"_k{i}"), F.col("_m").alias(f"_m{i}"), F.col("_n").alias(f"_n{i}")
        )
        if set(level) <= {"type_local"}:  # clean sales have the accepted dwelling types only
            med = F.broadcast(med)
        out = out.withColumn(f"_k{i}", _level_key(level)).join(med, f"_k{i}", "left")
    return out


def _prediction(c: Candidate) -> Column:
    expr = None
    for i, k in enumerate(c.minimum):
        if k is None:
            continue
        cond = F.col(f"_n{i}") >= k
        value = F.col(f"_m{i}")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def choose_candidate(clean: DataFrame, fit_vintages: Sequence[str], holdout: str) -> Candidate:
    """The candidate with the lowest mean absolute error on a held-out vintage."""
    train = clean.where(F.col("annee").isin(list(fit_vintages)))
    test = clean.where(F.col("annee") == holdout)
    scored = _attach(test, train)
    errors = scored.agg(
        *[F.avg(F.abs(F.col("prix_m2") - _prediction(c))).alias(c.name) for c in CANDIDATES]
    ).first()
    best = BASELINE
    for c in CANDIDATES:
        e = errors[c.name]
        if e is not None and (errors[best.name] is None or e < errors[best.name]):
            best = c
    return best


def predict_price_per_m2(
    clean: DataFrame,
    train_vintages: Sequence[str] = ("2023", "2024"),
    target_vintage: str = "2025",
    candidate: Candidate | None = None,
) -> DataFrame:
    """One prediction of price per m2 for every clean sale of the target vintage.

    The sale's own price is never used: predictions come from training
    vintages only. Without an explicit candidate, the last training vintage
    is held out to choose one.
    """
    train_vintages = sorted(train_vintages)
    clean = materialize(
        clean.where(F.col("annee").isin([*train_vintages, target_vintage])).select(
            "line_no", "annee", "departement", "code_commune", "type_local", "prix_m2"
        )
    )
    if candidate is None:
        if len(train_vintages) > 1:
            candidate = choose_candidate(clean, train_vintages[:-1], train_vintages[-1])
        else:
            candidate = BASELINE
    train = clean.where(F.col("annee").isin(train_vintages))
    test = clean.where(F.col("annee") == target_vintage).drop("prix_m2")
    return _attach(test, train).select(
        "line_no", _prediction(candidate).alias("prix_m2_pred")
    )


def baseline_prediction(
    clean: DataFrame,
    train_vintages: Sequence[str] = ("2023", "2024"),
    target_vintage: str = "2025",
) -> DataFrame:
    """The plain rule's predictions, as a yardstick for the model."""
    return predict_price_per_m2(clean, train_vintages, target_vintage, BASELINE)

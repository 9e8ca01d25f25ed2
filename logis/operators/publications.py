"""What a new publication of the register changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A deed's lines about one land parcel.
PARCEL = (
    "millesime", "date_mutation", "no_disposition", "code_departement", "code_commune_dvf", "section_cadastrale", "no_plan",
)


def publication_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Deed parcels with lines added, removed or corrected between two publications.

    Both have the raw register's columns. Lines are equal when all their columns
    but ``line_no`` are, as written and null equal to null. Repeated lines count:
    a line published twice instead of once is an added line. Equal lines are
    summed before any shuffle, so a line repeated very often costs little.

    Only the parcel's columns are shuffled as they are. A 64-bit hash stands for
    the others; it has to tell apart the lines of one parcel only.
    """
    others = [F.col(c) for c in new.columns if c not in ("line_no", *PARCEL)]
    # Nulls leave a hash as it is, so it also covers which columns are null.
    rest = F.xxhash64(*others, *[c.isNull() for c in others]).alias("_rest")
    both = new.select(*PARCEL, rest, F.lit(1).alias("_n")).unionByName(old.select(*PARCEL, rest, F.lit(-1).alias("_n")))
    changed = both.groupBy(*PARCEL, "_rest").agg(F.sum("_n").alias("_n")).where("_n <> 0")
    added, removed = F.col("nb_ajoutees"), F.col("nb_retirees")
    return (
        changed.groupBy(*PARCEL)
        .agg(F.sum(F.greatest("_n", F.lit(0))).alias("nb_ajoutees"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("nb_retirees"))
        .withColumn("statut", F.when(removed == 0, "ajout").when(added == 0, "retrait").otherwise("correction"))
    )

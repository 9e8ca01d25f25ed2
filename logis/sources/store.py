"""Stored tables partitioned by vintage and department, replaced all or nothing.

Every write stores its rows as a new version of the slices it processed and
then adds one small file to the table's manifest, which names them. Readers
take each slice from the latest version that the manifest names for it. Until
that file is there they see the old table, afterwards the new one, and a reader
that started earlier keeps its own. A processed slice without rows is named
too, and is empty from then on. Tables are read with their declared schema, so
codes stay text.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
import warnings
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logis.schemas import SLICE

log = logging.getLogger(__name__)

_MANIFEST = T.StructType([T.StructField(c, T.StringType()) for c in (*SLICE, "version")])


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a private temporary folder;
    on a cluster a missing setting is an error, never a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = sc.getConf().get("spark.checkpoint.dir")
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="logis-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where several aggregations (or a sampled range partitioning) would
    otherwise each recompute an expensive input; it also cuts lineage, so a
    lost executor does not replay the upstream stages.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored tables, under the shared checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/logis/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_once(df: DataFrame, name: str, **options: str) -> Iterator[DataFrame]:
    """``df`` as a Parquet table that several passes can read; it is deleted at the end."""
    spark = df.sparkSession
    path = work_root(spark, name)
    try:
        df.write.options(**options).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _slice_keys(slices: Iterable[tuple[str | None, str | None]]) -> list[tuple[str | None, str | None]]:
    return sorted(set(slices), key=lambda k: (k[0] or "", k[1] or ""))


def slices_of(df: DataFrame) -> list[tuple[str | None, str | None]]:
    """Distinct (vintage, department) pairs of a frame; one small row per slice reaches the driver."""
    return _slice_keys((r[0], r[1]) for r in df.select(*SLICE).distinct().collect())


_SEP, _NULL = "\u0001", "\u0002"


def _code(values: Iterable[str | None]) -> str:
    # An empty partition value is stored as null, so both name the same slice.
    return _SEP.join(v or _NULL for v in values)


def _is_one_of(columns: Sequence[str], rows: Iterable[Iterable[str | None]]) -> F.Column:
    """Whether partition columns have the values of one of the rows, so that a scan prunes all others.

    One membership test over an encoding of the columns, nulls included, which
    stays flat however many rows there are.
    """
    codes = sorted({_code(row) for row in rows})
    if not codes:
        return F.lit(False)
    text = [F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(_NULL)) for c in columns]
    return F.concat_ws(_SEP, *text).isin(codes)


def in_slices(slices: Sequence[tuple[str | None, str | None]]) -> F.Column:
    """Predicate for rows of the given (vintage, department) slices."""
    return _is_one_of(SLICE, slices)


def _current_versions(spark: SparkSession, root: str) -> list[tuple[str | None, str | None, str]]:
    """The latest version of every slice; one small row per slice reaches the driver."""
    named = spark.read.schema(_MANIFEST).parquet(f"{root}/manifest")
    return [tuple(r) for r in named.groupBy(*SLICE).agg(F.max("version")).collect()]


def _publish_version(spark: SparkSession, root: str, version: str, slices: Sequence[tuple[str | None, str | None]]) -> None:
    """Make a stored version current. Its one file appears in the manifest whole or not at all."""
    rows = [(annee or None, departement or None, version) for annee, departement in _slice_keys(slices)]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def write_slices(
    df: DataFrame, root: str, schema: T.StructType, processed: Sequence[tuple[str | None, str | None]]
) -> None:
    """Replace the processed slices of a table with the rows of ``df``; other slices stay.

    ``df`` must hold rows of processed slices only. Running the same write again
    leaves the same table, and so does a write that was stopped before its end.
    Two writers of the same slice at once leave the rows of one of them.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    try:
        last = max((int(v.split("-")[0]) for *_, v in _current_versions(spark, root)), default=0)
    except AnalysisException:
        last = 0
    version = f"{last + 1:012d}-{uuid.uuid4().hex[:12]}"
    # Rebalancing on the slice columns gives each slice few files, while
    # adaptive execution splits a very large slice over several tasks.
    out = df.select(*[f.name for f in schema.fields]).hint("rebalance", *SLICE)
    out.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", *SLICE).parquet(f"{root}/data")
    _publish_version(spark, root, version, processed)


def read_slices(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table written by :func:`write_slices`, with its declared schema."""
    root = root.rstrip("/")
    versions = _current_versions(spark, root)
    stored = spark.read.schema(T.StructType([*schema.fields, _MANIFEST["version"]])).parquet(f"{root}/data")
    return stored.where(_is_one_of(_MANIFEST.names, versions)).select(*schema.names)


def requested(
    df: DataFrame, name: str, departments: Sequence[str] | None = None, vintages: Sequence[str] | None = None
) -> DataFrame:
    """Rows of the requested departments and vintages of a table called ``name``.

    A requested department without rows is skipped with a warning, not an
    error. ``None`` requests every department (or vintage).
    """
    if vintages is not None:
        df = df.where(F.col("annee").isin(list(vintages)))
    if departments is not None:
        df = df.where(F.col("departement").isin(list(departments)))
        present = {r[0] for r in df.select("departement").distinct().collect()}
        for dep in departments:
            if dep not in present:
                msg = f"no stored slice for department {dep!r} in {name}; skipped"
                log.warning(msg)
                warnings.warn(msg, stacklevel=2)
    return df


def read_departments(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    departments: Sequence[str] | None = None,
    vintages: Sequence[str] | None = None,
) -> DataFrame:
    """Current rows of the requested departments and vintages of a stored table."""
    return requested(read_slices(spark, path, schema), path, departments, vintages)


def save_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace a catalog table wholly with ``df``, stored at ``location``."""
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)

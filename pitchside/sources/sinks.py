"""Output tables: staged replacement, merges into stored tables, CSV folders.

A warehouse is a folder of Parquet tables, one sub-folder per table. Each replacement is written
once, to a folder of its own, and becomes the table when a small version file that names it is
renamed into place. A job that stops at any point leaves the old or the new table, never neither,
and no plan overwrites a path it is reading. Earlier versions stay for readers that still use
them; removing them is left to the storage's retention rules.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def warehouse_root(spark: SparkSession) -> str:
    """Folder where jobs keep their tables: ``pitchside.warehouse`` if set, else a folder in the
    cluster's shared checkpoint folder. Both outlive the application, so a new one finds what a
    stopped one left."""
    conf = spark.conf.get("pitchside.warehouse", None)
    if conf:
        return conf.rstrip("/")
    return f"{spark.conf.get('spark.checkpoint.dir', None) or checkpoint_root(spark)}/pitchside-warehouse"


def warehouse_for(spark: SparkSession, source: str, job: str) -> str:
    """The warehouse folder of ``job`` over the tables under ``source``: jobs and inputs never
    share tables."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{job}-{tag}"


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Changes when a file under one of ``paths`` is added, removed or rewritten."""
    seen = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; jobs need it for checkpoints and default tables."""
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return ckpt.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, root: str, name: str) -> list[str]:
    fs, p = _fs(spark, f"{root}/{name}/_versions")
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table ``name`` was published under ``root``."""
    return any(v.isdigit() for v in _versions(spark, root, name))


def _manifest(spark: SparkSession, root: str, name: str) -> dict:
    """What the current version consists of: folders, each with the partitions that it provides."""
    newest = [v for v in _versions(spark, root, name) if v.isdigit()][-1]
    return json.loads(read_text(spark, f"{root}/{name}/_versions/{newest}"))


def _commit(spark: SparkSession, root: str, name: str, manifest: dict) -> None:
    """Make ``manifest`` the current version. Renaming to a new name is atomic; if another
    writer was faster, the rename fails and so does the job."""
    numbers = [int(v) for v in _versions(spark, root, name) if v.isdigit()]
    if not write_text(spark, f"{root}/{name}/_versions", f"{max(numbers, default=0) + 1:012d}", json.dumps(manifest)):
        raise RuntimeError(f"table {name} was replaced by another job")


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; False if ``name`` exists already."""
    fs, draft = _fs(spark, f"{folder}/draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    _, final = _fs(spark, f"{folder}/{name}")
    return not fs.exists(final) and fs.rename(draft, final)


def current_versions(spark: SparkSession, root: str, names) -> dict[str, dict]:
    """What the current version of each of the tables ``names`` consists of, for ``restore``."""
    return {name: _manifest(spark, root, name) for name in names}


def restore(spark: SparkSession, root: str, versions: dict[str, dict]) -> None:
    """Make earlier versions of tables the current ones again, where others have replaced them."""
    for name, manifest in versions.items():
        if _manifest(spark, root, name) != manifest:
            _commit(spark, root, name, manifest)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published table ``name`` under ``root``."""
    from pyspark.sql import functions as F

    manifest, parts = _manifest(spark, root, name), []
    for folder, values in manifest["folders"]:
        df = spark.read.parquet(f"{root}/{name}/{folder}")
        if values is not None:
            column = F.col(manifest["by"])
            known = column.isin(*[v for v in values if v is not None])
            df = df.where(known | column.isNull() if None in values else known).withColumn(manifest["by"], column.cast(manifest["type"]))
        parts.append(df)
    if not parts:  # all partitions were replaced by nothing
        return spark.createDataFrame([], StructType.fromJson(manifest["schema"]))
    return reduce(DataFrame.unionByName, parts)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging, scratch); never used on inputs."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stage(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` to a new folder of table ``name`` and return its path."""
    path = f"{root}/{name}/data-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def publish(spark: SparkSession, df: DataFrame | None, root: str, name: str, staged: str | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``, or with those staged before. Returns the
    published table, read back."""
    staged = staged or stage(df, root, name)
    _commit(spark, root, name, {"folders": [[staged.rsplit("/", 1)[-1], None]]})
    return read_stored(spark, root, name)


def stored_partitions(spark: SparkSession, root: str, name: str) -> list:
    """Partition values of table ``name``, as text where they are dates; none if it doesn't exist."""
    folders = _manifest(spark, root, name)["folders"] if table_exists(spark, root, name) else []
    return [v for _, values in folders for v in values]


def publish_partitions(spark: SparkSession, df: DataFrame, root: str, name: str, part_col: str, replaced=()) -> None:
    """Replace only the partitions of table ``name`` (partitioned by ``part_col``) that ``df``
    holds rows for, and those in ``replaced``, which go if it has none. The new version takes the
    other partitions from the folders they are in."""
    folder = f"data-{uuid.uuid4().hex}"
    df.write.partitionBy(part_col).parquet(f"{root}/{name}/{folder}")
    kind = df.schema[part_col].dataType.simpleString()
    # Partition values come from folder names; no row is read.
    fs, p = _fs(spark, f"{root}/{name}/{folder}")
    new = []
    if any(f.isDirectory() for f in fs.listStatus(p)):
        new = [_plain(r[0]) for r in spark.read.parquet(f"{root}/{name}/{folder}").select(part_col).distinct().collect()]
    gone = {*new, *map(_plain, replaced)}
    old = _manifest(spark, root, name)["folders"] if table_exists(spark, root, name) else []
    folders = [[f, [v for v in values if v not in gone]] for f, values in old] + [[folder, new]]
    _commit(spark, root, name, {"by": part_col, "type": kind, "schema": df.schema.jsonValue(), "folders": [x for x in folders if x[1]]})


def _plain(value):
    return value.isoformat() if isinstance(value, date) else value


def conform(df: DataFrame, schema) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name: declared columns in declared order and types.
    Text becomes whole numbers digit by digit ('487117.0' is 487117); text that is no whole number
    stops the job instead of turning into NULL."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from pitchside.functions.numbers import integer_part

    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the table definition: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        source = df.schema[f.name].dataType
        if isinstance(source, T.StringType) and isinstance(f.dataType, T.IntegralType):
            number = integer_part(c).try_cast(f.dataType)
            unreadable = F.raise_error(F.concat(F.lit(f"no number for {f.name}: "), c))
            c = F.when(number.isNull() & c.isNotNull(), unreadable).otherwise(number)
        elif source != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def reloaded(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` conformed to the definition of the stored table ``name`` when it exists, so a
    reload keeps the table's columns and types."""
    return conform(df, read_stored(spark, root, name).schema) if table_exists(spark, root, name) else df


class Load:
    """Tables that replace the current ones together, after all were written and checked."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.staged = spark, root, {}

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write the new rows of table ``name`` beside the current ones and return them."""
        self.staged[name] = stage(reloaded(self.spark, df, self.root, name), self.root, name)
        return self.spark.read.parquet(self.staged[name])

    def publish(self) -> dict[str, DataFrame]:
        """Make all staged rows current."""
        return {name: publish(self.spark, None, self.root, name, staged=path) for name, path in self.staged.items()}


def publish_many(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Stage every table, then publish them all: no table changes unless all were computed.
    Tables that exist already keep their definition."""
    load = Load(spark, root)
    for name, df in frames.items():
        load.stage(name, df)
    return load.publish()


def publish_csvs(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every frame as a CSV folder, then make them the current versions: none is replaced
    unless all are complete. Returns the folders."""
    folders = {name: f"data-{uuid.uuid4().hex}" for name in frames}
    for name, df in frames.items():
        write_csv(df, f"{root}/{name}/{folders[name]}")
    for name, folder in folders.items():
        _commit(spark, root, name, {"folders": [[folder, None]]})
    return {name: f"{root}/{name}/{folder}" for name, folder in folders.items()}


def write_csv(df: DataFrame, path: str) -> None:
    """New CSV folder with one header row; outer spaces survive and quotes are doubled."""
    (
        df.write
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def current_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder that holds the current version of an unpartitioned table or CSV folder."""
    return f"{root}/{name}/{_manifest(spark, root, name)['folders'][0][0]}"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_csv``: an unquoted empty field is NULL, a quoted empty
    field is the empty string."""
    return (
        spark.read.schema(schema)
        .option("nullValue", "\u0000")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Replace a database table's rows over JDBC. ``truncate`` keeps the table definition (its
    keys and types) instead of dropping and recreating it; rows go in batches."""
    w = (
        df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
        .option("truncate", "true").option("batchsize", batch_size)
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()

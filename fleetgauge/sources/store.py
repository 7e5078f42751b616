"""Publishing tables so that readers only ever see whole versions.

A published table is a folder of versions, ``<root>/<layer>/<name>/v=<id>``.
Writing a version changes nothing for readers.  They follow *releases*: small
files ``<root>/_releases/<id>.json``, each written last and naming the versions of
the tables that one run replaces.  A table's current version is the one that
the newest release naming the table gives.  So:

* all tables of a release switch at the same moment;
* a run stopped part way, even between two tables, leaves every earlier
  version current, and a rerun simply writes fresh versions;
* a run that decides not to publish (a failed quality gate) releases nothing;
* two runs that publish different tables never undo each other.

Nothing is deleted; retention of old versions is left to the operator.  File
system calls go through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disk.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_version_id() -> str:
    """A sortable, unique version id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_version(df: DataFrame, root: str, layer: str, name: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of ``<layer>/<name>`` that no reader sees
    before it is released; return its path."""
    path = f"{table_path(root, layer, name)}/v={version or new_version_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def release(spark: SparkSession, root: str, versions: dict[str, str]) -> str:
    """Make written versions current, all at once.

    ``versions`` maps ``<layer>/<name>`` to the path that ``write_version`` returned.
    The release is written under a name that readers pass over and then renamed.
    """
    fs, folder, jvm = _fs(spark, f"{root.rstrip('/')}/_releases")
    fs.mkdirs(folder)
    release_id = new_version_id()
    unseen, final = (jvm.org.apache.hadoop.fs.Path(folder, f"{release_id}{ending}") for ending in (".part", ".json"))
    body = json.dumps({table: path.rstrip("/").rsplit("/", 1)[1] for table, path in versions.items()})
    out = fs.create(unseen, False)
    out.write(bytearray(body, "utf-8"))
    out.close()
    if not fs.rename(unseen, final):
        raise OSError(f"could not write release {final.toString()}")
    return release_id


def publish_table(df: DataFrame, root: str, layer: str, name: str,
                  version: str | None = None) -> str:
    """Write ``df`` as a new version of ``<layer>/<name>`` and release it alone;
    return its path."""
    path = write_version(df, root, layer, name, version)
    release(df.sparkSession, root, {f"{layer}/{name}": path})
    return path


def publish_alone(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Publish a table under ``root`` and return it read back."""
    return df.sparkSession.read.parquet(publish_table(df, root, layer, name))


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of every released table's current version, as of one moment.

    A reader of several tables that belong together should take all their
    paths from one call.
    """
    fs, folder, jvm = _fs(spark, f"{root.rstrip('/')}/_releases")
    if not fs.exists(folder):
        return {}
    found: dict[str, str] = {}
    for path in sorted((s.getPath() for s in fs.listStatus(folder)), key=lambda p: p.getName()):
        if path.getName().endswith(".json"):
            stream = fs.open(path)
            found |= json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
    return {table: f"{root.rstrip('/')}/{table}/{version}" for table, version in found.items()}


def current_version(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    """Path of the table's current version, or None if never released."""
    return current_versions(spark, root).get(f"{layer}/{name}")


def read_published(spark: SparkSession, root: str, layer: str, name: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a published table.

    With ``schema`` the stored columns are checked against it (names and
    types, in order) so a consumer fails fast on a table of another shape.
    """
    path = current_version(spark, root, layer, name)
    if path is None:
        raise FileNotFoundError(f"table {layer}/{name} has no published version under {root}")
    df = spark.read.parquet(path)
    if schema is not None:
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in schema.fields]
        if got != want:
            raise ValueError(f"table {layer}/{name} has columns {got}, expected {want}")
    return df


def latest_marked(spark: SparkSession, base: str, marker_suffix: str) -> str | None:
    """Newest ``<base>/v=<id>`` folder that has a sibling ``v=<id><suffix>``
    marker, written only after the folder itself was complete."""
    fs, root, jvm = _fs(spark, base)
    if not fs.exists(root):
        return None
    names = {s.getPath().getName() for s in fs.listStatus(root)}
    done = sorted(n for n in names if n.startswith("v=") and not n.endswith(marker_suffix)
                  and f"{n}{marker_suffix}" in names)
    return f"{base.rstrip('/')}/{done[-1]}" if done else None

"""Folder operations and versioned table snapshots on any Hadoop file system.

A table is a folder of versions ``v000001-<id>/``; a version becomes visible
only when its ``_COMMITTED`` marker exists, and the marker is written after
every data file of the version.  Readers always take the highest committed
version, so a writer that stops midway never exposes a partial table and a
rerun simply writes a new version.  Tables kept current by merges are cut into
parts, and a new version takes over the files of parts that did not change.
Nothing here deletes data it did not create in the same run.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v(\d{6,})-([0-9a-f]+)$")


class FileSystem:
    """Thin access to the Hadoop ``FileSystem`` of the session (driver side)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def list(self, path: str) -> list[tuple[str, bool, int]]:
        """``(name, is_dir, length)`` of the entries of a folder ([] if absent)."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [
            (s.getPath().getName(), bool(s.isDirectory()), int(s.getLen()))
            for s in fs.listStatus(p)
        ]

    def write_text(self, path: str, text: str) -> None:
        """Write a new file, which is seen under its name only once it is complete."""
        fs, p = self._fs(f"{path}.writing")
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if self.exists(path) or not self.rename(f"{path}.writing", path):
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def rename(self, src: str, dst: str) -> bool:
        fs, s = self._fs(src)
        _, d = self._fs(dst)
        return bool(fs.rename(s, d))

    def set_time(self, path: str, seconds: int) -> None:
        """Set when a file was last changed, in seconds since 1970."""
        fs, p = self._fs(path)
        fs.setTimes(p, seconds * 1000, -1)

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created (staging left by a failed write)."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files in a written folder (no markers or hidden files)."""
    return [
        name
        for name, is_dir, _ in FileSystem(spark).list(folder)
        if not is_dir and not name.startswith(("_", "."))
    ]


class SnapshotTable:
    """A table whose every write is a complete, atomically published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def _versions(self) -> list[tuple[int, str, bool]]:
        found = []
        for name, is_dir, _ in self.fs.list(self.root):
            m = _VERSION.match(name)
            if is_dir and m:
                path = f"{self.root}/{name}"
                found.append((int(m.group(1)), path, self.fs.exists(f"{path}/{COMMIT_MARKER}")))
        return sorted(found)

    def latest(self) -> tuple[int, str] | None:
        """``(version, path)`` of the newest committed version, if any."""
        committed = [(v, p) for v, p, ok in self._versions() if ok]
        return committed[-1] if committed else None

    def meta(self) -> dict:
        """Metadata stored with the newest committed version ({} if none)."""
        cur = self.latest()
        if cur is None:
            return {}
        text = self.fs.read_text(f"{cur[1]}/{COMMIT_MARKER}")
        return json.loads(text) if text.strip() else {}

    def read(self, part: str | None = None) -> DataFrame:
        cur = self.latest()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        schemas = self.meta().get("schemas")
        if schemas:
            name = part or next(iter(schemas))
            return self.read_parts(name, StructType.fromJson(schemas[name]))
        return self.spark.read.parquet(f"{cur[1]}/{part}" if part else cur[1])

    def folders(self, name: str) -> dict[str, str]:
        """The folder of each part of the sub-table ``name``, by the value of ``part``."""
        return self.meta().get("folders", {}).get(name, {})

    def read_parts(self, name: str, schema: StructType | str, parts: Collection[str] | None = None) -> DataFrame:
        """Rows of the given parts of a sub-table (all by default); parts it lacks have none."""
        found = [f"{self.root}/{f}" for part, f in self.folders(name).items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def write_parts(self, tables: Mapping[str, DataFrame], meta: dict | None = None, whole: Collection[str] = ()) -> str:
        """Publish a version in which only the parts held by ``tables`` are written.

        Each DataFrame has a string column ``part``.  Its parts replace those of
        the same value; all others keep their files.  Sub-tables named in
        ``whole`` are replaced as a whole.
        """
        cur = self.latest()
        version = f"v{(cur[0] if cur else 0) + 1:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{version}"
        old = self.meta()
        folders, schemas = dict(old.get("folders", {})), dict(old.get("schemas", {}))
        try:
            for name, df in tables.items():
                df.write.mode("errorifexists").partitionBy("part").parquet(f"{path}/{name}")
                new = [f for f, is_dir, _ in self.fs.list(f"{path}/{name}") if is_dir and f.startswith("part=")]
                folders[name] = ({} if name in whole else folders.get(name, {})) | {
                    f.removeprefix("part="): f"{version}/{name}/{f}" for f in new
                }
                schemas[name] = df.drop("part").schema.jsonValue()
        except Exception:
            self.fs.delete_own(path)
            raise
        self.fs.write_text(f"{path}/{COMMIT_MARKER}", json.dumps({**(meta or {}), "folders": folders, "schemas": schemas}))
        return path

    def write(self, parts: DataFrame | Mapping[str, DataFrame], meta: dict | None = None) -> str:
        """Write a new version (one DataFrame, or named sub-tables) and publish it."""
        cur = self.latest()
        version = (cur[0] if cur else 0) + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        try:
            if isinstance(parts, DataFrame):
                parts.write.mode("errorifexists").parquet(path)
            else:
                for name, df in parts.items():
                    df.write.mode("errorifexists").parquet(f"{path}/{name}")
        except Exception:
            self.fs.delete_own(path)
            raise
        self.fs.write_text(f"{path}/{COMMIT_MARKER}", json.dumps(meta or {}))
        return path


class AppendLog:
    """Append-only table of batches keyed by an increasing batch id.

    Each batch is written once under ``batch=<id>-<attempt>/`` and published
    by its ``_COMMITTED`` marker.  A batch id already committed is skipped, so
    a stream that replays its last micro-batch after a restart writes nothing
    twice.
    """

    _BATCH = re.compile(r"^batch=(\d+)-([0-9a-f]+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name, is_dir, _ in self.fs.list(self.root):
            m = self._BATCH.match(name)
            if is_dir and m:
                path = f"{self.root}/{name}"
                if int(m.group(1)) not in out and self.fs.exists(f"{path}/{COMMIT_MARKER}"):
                    out[int(m.group(1))] = path
        return out

    def append(self, batch_id: int, df: DataFrame, meta: dict | None = None) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is committed."""
        if batch_id in self.committed():
            return False
        path = f"{self.root}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            self.fs.delete_own(path)
            raise
        self.fs.write_text(f"{path}/{COMMIT_MARKER}", json.dumps(meta or {}))
        return True

    def meta(self) -> dict[int, dict]:
        out = {}
        for bid, path in self.committed().items():
            text = self.fs.read_text(f"{path}/{COMMIT_MARKER}")
            out[bid] = json.loads(text) if text.strip() else {}
        return out

    def read(self, schema, batches: Collection[int] | None = None) -> DataFrame:
        """Rows of the given committed batches (all by default)."""
        paths = [p for b, p in sorted(self.committed().items()) if batches is None or b in batches]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

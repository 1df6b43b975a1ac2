"""Path operations and atomic directory publishing on any Hadoop file system."""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing, suppress
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_COPY_BUFFER_BYTES = 1 << 20
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._path.suffix(f"/{name}"))

    @property
    def path(self) -> str:
        """The path as a string, for Spark readers and writers."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_finished(self) -> bool:
        """Return whether this is a directory containing a ``_SUCCESS`` marker."""
        return self._fs.isDirectory(self._path) and (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """List this directory's entry names in sorted order, excluding those hidden from Spark."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def first_bytes(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of the file."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def write_joined(self, header: bytes, files: Iterable["Location"]) -> None:
        """Concatenate ``header`` and ``files`` into a new file using a buffered stream copy."""
        copy_bytes = self._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(self._fs.create(self._path, False)) as target:
            target.write(bytearray(header))
            for file in files:
                with closing(file._fs.open(file._path)) as source:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)

    def join_parts(self, header: bytes, parts: Sequence["Location"]) -> None:
        """Like ``write_joined``, for non-empty scratch files in one directory. May delete them.

        Uses native concat if the parts and this path share a file system that supports it. Falls
        back to copying if concat is unavailable or fails, as it does in HDFS encryption zones.
        """
        if parts and self._can_concat(parts[0]):
            merged_file, header_file = (
                parts[0]._hidden_sibling(label) for label in ("joined", "opening")
            )
            # Start with an empty target: some file systems append to it and others overwrite it.
            merged_file.write_joined(b"", [])
            header_file.write_joined(header, [])
            with suppress(Py4JJavaError, PySparkException, OSError):
                merged_file._concat([header_file, *parts] if header else parts)
                header, parts = b"", [merged_file]
                self._fs.mkdirs(self._path.getParent())
                merged_file._rename(self)
                return
        self.write_joined(header, parts)

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            )

    def publish_json(self, content: dict) -> None:
        """Atomically create a small JSON file. Fails if it already exists."""
        staging_file = self._hidden_sibling("draft")
        staging_file.write_joined(json.dumps(content).encode(), [])
        staging_file._rename(self)

    def publish_folder(
        self, write_fn: Callable[[str], None], replace: bool = False
    ) -> None:
        """Call ``write_fn`` on a hidden staging directory, then rename it to this path.

        Fails if the path exists, unless ``replace`` is set. A replaced directory is moved to a
        hidden sibling path rather than deleted.
        """
        if not replace:
            self.require_absent()
        staging_dir = self._hidden_sibling("draft")
        write_fn(staging_dir.path)
        if not staging_dir.is_finished():
            self._fs.create((staging_dir / SUCCESS_MARKER)._path, False).close()
        if replace and self.exists():
            self._rename(self._hidden_sibling("replaced"))
        staging_dir._rename(self)

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path exists."""
        if self.exists():
            raise FileExistsError(f"refusing to overwrite {self.path}")

    def require_present(self) -> None:
        """Raise ``FileNotFoundError`` if this path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"input not found: {self.path}")

    def _at(self, hadoop_path: JavaObject) -> "Location":
        location = copy(self)
        location._path = hadoop_path
        return location

    def _can_concat(self, part: "Location") -> bool:
        same_fs = self._fs.getUri().equals(part._fs.getUri())
        return same_fs and self._fs.hasPathCapability(part._path, _CONCAT_CAPABILITY)

    def _concat(self, files: Sequence["Location"]) -> None:
        paths = self._jvm.java.lang.reflect.Array.newInstance(
            self._path.getClass(), len(files)
        )
        for i, file in enumerate(files):
            paths[i] = file._path
        self._fs.concat(self._path, paths)

    def _hidden_sibling(self, label: str) -> "Location":
        parent = self._at(self._fs.makeQualified(self._path).getParent())
        # Spark treats a name containing "=" as a partition directory and would not hide it.
        return (
            parent / f"_{self._path.getName().replace('=', '-')}.{label}-{uuid4().hex}"
        )

    def _rename(self, target: "Location") -> None:
        target.require_absent()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

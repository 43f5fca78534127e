"""File operations that DataFrame writers do not provide, on any file system Spark is configured for.

Nothing here overwrites data. Only `Folder.scratch` deletes, and only the temporary directory it created.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME_SEPARATOR = "\0"


class FileInfo(NamedTuple):
    name: str
    size: int


class Folder:
    """A path on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str | int) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def parent(self) -> "Folder":
        return Folder(
            self.spark,
            self._system.makeQualified(self._location).getParent().toString(),
        )

    def pending(self) -> "Folder":
        """Return a unique staging path under this directory that Spark readers ignore."""
        return self / f"_pending-{uuid.uuid4().hex}"

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Create a hidden temporary subdirectory and delete it when the context exits."""
        temp_dir = self.pending().make()
        try:
            yield temp_dir
        finally:
            temp_dir._system.delete(temp_dir._location, True)

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_empty_file(self) -> bool:
        return self._system.isFile(self._location) and not self.size()

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system, where file lookups need no API request."""
        return self.uri().startswith("file:")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._location).toUri().toString()

    def names(self) -> list[str]:
        """Return sorted entry names, or an empty list if the directory is missing. Use `files` for large directories."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since fetching them individually costs several Py4J calls per entry.
        joined_paths = (
            self._class("scala.Predef")
            .genericWrapArray(self._paths())
            .mkString(_NAME_SEPARATOR)
        )
        return sorted(
            path.rpartition("/")[2]
            for path in joined_paths.split(_NAME_SEPARATOR)
            if path
        )

    def files(self, name_filter: Callable[[str], object]) -> Iterator[FileInfo]:
        """Yield files matching `name_filter`, in no particular order. The listing is paginated to limit memory use."""
        if self.exists():
            statuses = self._system.listStatusIterator(self._location)
            while statuses.hasNext():
                status = statuses.next()
                if name_filter(name := status.getPath().getName()) and status.isFile():
                    yield FileInfo(name, status.getLen())

    def listing(self) -> DataFrame:
        """Return a DataFrame with each entry's `name`. As with Spark's file index, the names stay in the JVM."""
        if not self.exists():
            return self.spark.range(0).select(F.lit("").alias("name"))
        path_strings = self._class("org.apache.commons.lang3.ArrayUtils").toStringArray(
            self._as_list(self._paths()).toArray()
        )
        string_encoder = self._class("org.apache.spark.sql.Encoders").STRING()
        paths_ds = self.spark._jsparkSession.createDataset(
            self._as_list(path_strings), string_encoder
        )
        return DataFrame(paths_ds.toDF(), self.spark).select(
            F.substring_index("value", "/", -1).alias("name")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def make(self) -> "Folder":
        self._system.mkdirs(self._location)
        return self

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this directory, creating the directory if needed. Fail if the file exists."""
        stream = self._system.create((self / name)._location, False)
        try:
            stream.writeBytes(text.encode().decode("latin-1"))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file from this directory."""
        stream = self._system.open((self / name)._location)
        try:
            return self._class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def copy_from(
        self,
        sources: Sequence[tuple["Folder", int]],
        prefix: str = "",
        suffix: str = "",
    ) -> None:
        """Create a file at this path from the given number of bytes of each source, with an ASCII prefix and suffix."""
        copy = self._class("org.apache.commons.io.IOUtils").copyLarge
        with closing(self._system.create(self._location, False)) as output_stream:
            output_stream.writeBytes(prefix)
            for source, size in sources:
                with closing(source._system.open(source._location)) as input_stream:
                    if copy(input_stream, output_stream, 0, size) != size:
                        raise EOFError(f"{source.path} has fewer than {size} bytes")
            output_stream.writeBytes(suffix)

    def can_concatenate(self) -> bool:
        return self._system.hasPathCapability(
            self._location, "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence["Folder"]) -> None:
        """Concatenate sibling part files into a new file at this path. The file system may remove the parts."""
        paths = self.spark.sparkContext._gateway.new_array(
            self._class("org.apache.hadoop.fs.Path"), len(parts)
        )
        for index, part in enumerate(parts):
            paths[index] = part._location
        self._system.create(self._location, False).close()
        self._system.concat(self._location, paths)

    def publish_as(self, target: "Folder") -> None:
        """Publish this completed directory or file atomically by renaming it to `target`."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing there?"
            )

    def _as_list(self, array):
        wrapped = self._class("scala.Predef").genericWrapArray(array)
        return self._class("scala.collection.JavaConverters").seqAsJavaList(wrapped)

    def _paths(self):
        return self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )

    @cached_property
    def _location(self):
        return self._class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

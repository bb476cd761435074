"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# By default, a file stream skips files more than a week older than the latest one it has seen,
# such as a backlog restored with its original modification times.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}


class Folder:
    """A directory on a Hadoop file system. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.location).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        if set(self.location) & set("*?[]{}\\"):
            raise ValueError(f"a location cannot itself be a pattern: {self.location}")
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path(pattern))
        if not matches:
            return []
        # Fetch all paths as a single string to avoid a JVM round trip per path.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        listing = getattr(
            self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        root = paths[0].toString().rsplit("/", depth)[0]
        return f",{listing[1:-1]}".split(f",{root}/")[1:]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        self._files.mkdirs(self._path(name))

    def create_text(self, name: str, content: str) -> None:
        self.create_file(name, content.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.location}/{new_name}")

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subdirectory and delete only that directory on exit."""
        name = f"scratch-{uuid4().hex}"
        self.create_folder(name)
        try:
            yield Folder(self._spark, f"{self.location}/{name}")
        finally:
            self._files.delete(self._path(name), True)

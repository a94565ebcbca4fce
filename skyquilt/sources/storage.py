"""Access to individual files and folders, with the file system resolved from the path."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_S3_SCHEMES = ("s3", "s3a", "s3n")
# Maps Hadoop's fs.s3a.* config keys to Arrow's S3 options.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_TEMP_FILE_MARKER = ".draft-"


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's readers report it."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def _resolve_viewfs_path(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but resolve ViewFs paths through the mount table. The path need not exist yet."""
    path = qualify_path(spark, path)
    if not path.startswith("viewfs:"):
        return path
    file_system, hadoop_path = _hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        return file_system.resolvePath(hadoop_path).toString().rstrip("/")
    return f"{_resolve_viewfs_path(spark, hadoop_path.getParent().toString())}/{hadoop_path.getName()}"


def s3_file_system(spark: SparkSession, bucket: str) -> arrow_fs.FileSystem:
    """Create an S3 file system with Spark's credentials, endpoint and region. Per-bucket settings take precedence."""
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(
            f"fs.s3a.bucket.{bucket}.{name}", hadoop_conf.get(f"fs.s3a.{name}")
        )

    options = {
        option: value
        for name, option in _S3_SETTINGS.items()
        if (value := get_setting(name))
    }
    if not options.keys() & {"region", "endpoint_override"}:
        options["region"] = arrow_fs.resolve_s3_region(bucket)
    return arrow_fs.S3FileSystem(
        scheme="http" if get_setting("connection.ssl.enabled") == "false" else "https",
        **options,
    )


def _arrow_path(spark: SparkSession, path: str) -> tuple[arrow_fs.FileSystem, str]:
    uri = _resolve_viewfs_path(spark, path)
    scheme, _, rest = uri.partition(":")
    rest = rest.lstrip("/")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), f"/{rest}"
    if scheme in _S3_SCHEMES:
        return s3_file_system(spark, rest.partition("/")[0]), rest
    return arrow_fs.FileSystem.from_uri(uri)


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Check whether a ``Folder`` can access ``path``. Some stores work only with Spark's own readers and writers."""
    try:
        file_system, arrow_path = _arrow_path(spark, path)
        file_system.get_file_info(arrow_path)
    except (pa.ArrowException, OSError):
        return False
    return True


class Folder:
    """A folder with atomic file writes. It is serializable, so it can be used in Spark tasks.

    Tasks access it through Arrow, using Spark's S3 settings and ViewFs mounts. For other object stores, Arrow
    takes the credentials from the environment or the instance role.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._known_parent = None
        self._fs, self._root = _arrow_path(spark, path)

    def read(self, name: str) -> bytes | None:
        """Return the content of a file, or None if there is no such file."""
        path = self._resolve(name)
        if not self._fs.get_file_info(path).is_file:
            return None
        with self._fs.open_input_file(path) as stream:
            return stream.read()

    def entries(self, name: str = "") -> Iterator[tuple[str, int, int | None]]:
        """Yield the relative path, mtime in microseconds and size (None for folders) of each entry in a subfolder.

        Temporary files from incomplete writes and Hadoop checksum files are skipped.
        """
        for entry in self._fs.get_file_info(
            arrow_fs.FileSelector(self._resolve(name).rstrip("/"))
        ):
            base_name = entry.base_name
            if not base_name.startswith(_TEMP_FILE_MARKER) and not (
                base_name.startswith(".") and base_name.endswith(".crc")
            ):
                yield posixpath.join(name, base_name), (entry.mtime_ns or 0) // 1000, (
                    entry.size if entry.is_file else None
                )

    def open(self, name: str) -> pa.NativeFile:
        """Open a seekable input stream, for files too large to hold in memory."""
        return self._fs.open_input_file(self._resolve(name))

    def write(self, name: str, content: bytes) -> None:
        with self.create(name) as stream:
            stream.write(content)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open an output stream to a file that becomes visible when the ``with`` block exits."""
        path = staging_path = self._resolve(name)
        # Object stores need no temporary file, as an upload is visible only once it is complete.
        if self._fs.type_name in ("local", "hdfs"):
            # Use a hidden name so that readers skip temporary files left behind by failed tasks.
            parent = posixpath.dirname(path)
            staging_path = f"{parent}/{_TEMP_FILE_MARKER}{uuid.uuid4().hex}"
            if parent != self._known_parent:
                self._fs.create_dir(parent)
                self._known_parent = parent
        with self._fs.open_output_stream(
            staging_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        if staging_path != path:
            self._fs.move(staging_path, path)

    def _resolve(self, name: str) -> str:
        """Return the full path of ``name``. Names come from the data, so '..' is escaped to prevent path traversal."""
        return "/".join(
            [
                self._root,
                *("%2E%2E" if part == ".." else part for part in name.split("/")),
            ]
        )


def split_folder_and_name(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent, name = posixpath.split(path)
    return Folder(spark, parent or "."), name

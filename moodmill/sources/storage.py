"""File access from Spark tasks, where Python workers can use Arrow's file systems but not Hadoop's."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from moodmill.sources import folders

_BYTES_AT_A_TIME = 2**22

# Maps each Arrow S3 option to the suffix of the corresponding Hadoop config key.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A directory on the Arrow file system named by ``system``. If that is None, ``path`` is a URI."""

    system: str | None
    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> TaskFolder:
        """Resolve ``path`` using the Spark session's Hadoop configuration."""
        return cls.from_uri(
            folders.qualify_path(spark, path), spark._jsc.hadoopConfiguration().get
        )

    @classmethod
    def from_uri(cls, uri: str, get_conf: Callable[[str], str | None]) -> TaskFolder:
        """Map a Hadoop URI and credentials to Arrow. Without credentials, Arrow uses the machine's identity."""
        scheme, host, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
        ).groups()
        if scheme in ("s3", "s3a", "s3n"):
            fs_name, root = "S3FileSystem", host
            options = {
                option: get_conf(f"fs.s3a.bucket.{host}.{suffix}")
                or get_conf(f"fs.s3a.{suffix}")
                for option, suffix in _S3_SETTINGS.items()
            }
        elif scheme in ("abfs", "abfss", "wasb", "wasbs"):
            fs_name, (root, account) = "AzureFileSystem", host.split("@")
            options = {
                "account_name": account.split(".")[0],
                "account_key": get_conf(f"fs.azure.account.key.{account}"),
            }
        else:
            return cls(None, quote(uri, safe=":/@"))
        return cls(
            fs_name,
            root + path,
            {option: value for option, value in options.items() if value},
        )

    def entries(self, path: str) -> dict[str, bool]:
        """List a subdirectory, mapping each entry's path to whether it is a file."""
        filesystem, full_path = self._locate(path)
        file_infos = filesystem.get_file_info(fs.FileSelector(full_path))
        return {
            posixpath.join(path, entry.base_name): entry.is_file for entry in file_infos
        }

    def read(self, path: str) -> pa.NativeFile:
        """Open a file as a binary input stream."""
        filesystem, full_path = self._locate(path)
        return filesystem.open_input_stream(full_path, compression=None)

    def write(self, path: str, source: pa.NativeFile) -> int:
        """Copy a stream to a hidden temporary file, move it to ``path``, and return its size in bytes."""
        filesystem, target_path = self._locate(path)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}.tmp"
        )
        filesystem.create_dir(posixpath.dirname(target_path))
        with source, filesystem.open_output_stream(temp_path, compression=None) as sink:
            bytes_written = sum(
                map(sink.write, iter(partial(source.read, _BYTES_AT_A_TIME), b""))
            )
        filesystem.move(temp_path, target_path)
        return bytes_written

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if posixpath.isabs(path) or ".." in path.split("/"):
            raise ValueError(f"{path!r} leads outside the folder")
        filesystem, root = self._connection
        return filesystem, posixpath.join(root, path)

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self.system:
            return getattr(fs, self.system)(**self.options), self.path
        return fs.FileSystem.from_uri(self.path)

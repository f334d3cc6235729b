"""Object storage abstraction for use inside Spark tasks.

Spark's built-in writers cannot control a file's name or ACL, so tasks write the archive directly,
either through an object store's API or to a directory. Both backends replace objects atomically,
so tasks can safely fail or be retried.
"""

import abc
import contextlib
import datetime as dt
import functools
import io
import itertools
import os
import posixpath
import shutil
import stat
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import urlparse

from pyarrow import fs as arrow_fs

from airledger.functions.grants import (
    PUBLIC_READ,
    OWNER_FULL_CONTROL,
    Grant,
    has_public_read,
)
from airledger.functions.numbers import MIB
from airledger.session import runs_on_cluster

# Name of the staging directories that keep incomplete files separate from published keys.
INCOMING = "_incoming"

# Initial multipart upload part size. It doubles every 1,000 parts, as S3 allows at most 10,000.
UPLOAD_PART_BYTES = 8 * MIB

_COPY_BUFFER = 4 * MIB
# Even a tiny Parquet file takes dozens of writes; buffer them to avoid one request per write.
_WRITE_BUFFER = 32 * 1024
_S3_SCHEMES = ("s3", "s3a")
_EPOCH = dt.datetime.fromtimestamp(0, dt.UTC)


@dataclass(frozen=True)
class Store:
    """Storage root for buckets: ``s3://``, or a ``file:`` or ``hdfs:`` parent directory.

    A path without a scheme is treated as local and is rejected on a cluster. For S3, ``connect``
    is a factory for a boto3-compatible client, which allows custom credentials or endpoints.
    """

    root: str
    connect: Callable[[], Any] | None = None

    def __post_init__(self):
        if urlparse(self.root).scheme:
            return
        if not self.root or runs_on_cluster():
            raise ValueError(f"{self.root!r} is not a URI that all executors can reach")
        # Use an absolute path because Python workers have their own working directories.
        object.__setattr__(self, "root", f"file:{os.path.abspath(self.root)}")

    def uri(self, bucket: str, key: str = "") -> str:
        """Return the URI of an object or prefix for use with Spark readers and writers."""
        root = self.root.replace("s3://", "s3a://", 1)
        return posixpath.join(root, bucket, key).rstrip("/")

    def bucket(self, name: str) -> "Bucket":
        """Connect to a bucket. Raises ``ValueError`` for an invalid name or unsupported scheme."""
        if not _is_safe_key(name) or "/" in name:
            raise ValueError(f"not a bucket name: {name!r}")
        bucket_uri, (scheme, _, rest) = posixpath.join(
            self.root, name
        ), self.root.partition(":")
        if scheme in _S3_SCHEMES:
            s3_bucket, _, prefix = (
                posixpath.join(rest, name, "").lstrip("/").partition("/")
            )
            return S3Bucket((self.connect or _default_client)(), s3_bucket, prefix)
        if scheme == "file":
            path = bucket_uri.removeprefix("file://").removeprefix("file:")
            return MountedBucket(arrow_fs.LocalFileSystem(), path)
        if scheme == "hdfs":
            return FolderBucket(*arrow_fs.FileSystem.from_uri(bucket_uri))
        raise ValueError(f"unsupported destination {self.root!r}")

    def buckets(self) -> Callable[[str], "Bucket"]:
        """Return a cached version of ``bucket`` that connects once per bucket."""
        return functools.cache(self.bucket)


class ListingEntry(NamedTuple):
    """An object or directory in a listing. Only objects have a size and mtime (microseconds).

    Directory keys end with a slash. The bucket root has an empty key.
    """

    key: str
    size: int | None = None
    modified: int | None = None


class Bucket(abc.ABC):
    """Interface to a connected bucket. Failed storage operations raise ``OSError``."""

    @abc.abstractmethod
    def exists(self, key: str) -> bool:
        """Return whether an object exists at the key."""

    @abc.abstractmethod
    def children(self, folder: str) -> Iterator[ListingEntry]:
        """List the objects and subdirectories in a directory, non-recursively."""

    @abc.abstractmethod
    def read(self, key: str) -> bytes:
        """Read an entire object into memory."""

    @abc.abstractmethod
    def create(
        self, key: str, public: bool
    ) -> contextlib.AbstractContextManager[BinaryIO]:
        """Open an output stream of any size. An existing object is replaced only on completion."""

    @abc.abstractmethod
    def copy_from(
        self, source: "Bucket", source_key: str, key: str, public: bool
    ) -> None:
        """Copy an object from a bucket in the same store."""

    @abc.abstractmethod
    def grants(self, key: str) -> list[Grant]:
        """Fetch an object's current ACL grants from the store."""

    @abc.abstractmethod
    def grant_public_read(self, key: str) -> None:
        """Make an object publicly readable without modifying its content."""

    @abc.abstractmethod
    def discard_drafts(self, name: str) -> None:
        """Delete the caller's uniquely named staging directory under ``INCOMING``."""

    def put(self, key: str, content: bytes, public: bool) -> None:
        """Write an object from in-memory bytes."""
        with self.create(key, public) as stream:
            stream.write(content)

    def is_public(self, key: str) -> bool:
        """Return whether an object is publicly readable."""
        return has_public_read(self.grants(key))


class FolderBucket(Bucket):
    """Directory-backed bucket that commits writes by renaming temp files. ACLs are unsupported."""

    def __init__(self, filesystem: arrow_fs.FileSystem, folder: str):
        self._filesystem = filesystem
        self._folder = folder
        # Shard the staging directory to reduce lock contention between concurrent tasks.
        self._scratch = posixpath.join(
            posixpath.dirname(folder), INCOMING, uuid.uuid4().hex[:2]
        )
        self._drafts = f"{self._scratch}/{uuid.uuid4().hex}"
        self._draft_numbers = itertools.count()
        self._known_folders: set[str] = set()

    def exists(self, key: str) -> bool:
        return (
            _is_safe_key(key)
            and self._filesystem.get_file_info(self._path(key)).is_file
        )

    def children(self, folder: str) -> Iterator[ListingEntry]:
        selector = arrow_fs.FileSelector(
            posixpath.join(self._folder, folder), allow_not_found=True
        )
        for info in self._filesystem.get_file_info(selector):
            key = folder + info.base_name
            yield (
                ListingEntry(key, info.size, info.mtime_ns // 1000)
                if info.is_file
                else ListingEntry(f"{key}/")
            )

    def read(self, key: str) -> bytes:
        with self._filesystem.open_input_file(self._path(key)) as stream:
            return stream.read()

    @contextlib.contextmanager
    def create(self, key: str, public: bool) -> Iterator[BinaryIO]:
        target_path = self._path(key)
        temp_path = f"{self._drafts}-{next(self._draft_numbers)}"
        self._make_folder(self._scratch)
        try:
            with self._open_draft(temp_path) as stream:
                yield stream
            self._set_visibility(temp_path, public)
            self._publish(temp_path, target_path)
        except BaseException:
            with contextlib.suppress(OSError):
                self._filesystem.delete_file(temp_path)
            raise

    def copy_from(
        self, source: "FolderBucket", source_key: str, key: str, public: bool
    ) -> None:
        with self._filesystem.open_input_file(source._path(source_key)) as src:
            with self.create(key, public) as dst:
                shutil.copyfileobj(src, dst, min(src.size() + 1, _COPY_BUFFER))

    def grants(self, key: str) -> list[Grant]:
        raise OSError("this file system has no grants")

    def grant_public_read(self, key: str) -> None:
        raise OSError("this file system has no grants")

    def discard_drafts(self, name: str) -> None:
        with contextlib.suppress(FileNotFoundError):
            self._filesystem.delete_dir(self._path(f"{INCOMING}/{name}"))

    def _path(self, key: str) -> str:
        """Resolve a key to a path. Keys come from input data, so path traversal is rejected."""
        if not _is_safe_key(key):
            raise OSError(f"unusable key: {key!r}")
        return f"{self._folder}/{key}"

    def _make_folder(self, folder: str) -> None:
        if folder not in self._known_folders:
            self._filesystem.create_dir(folder)
            self._known_folders.add(folder)

    def _open_draft(self, path: str) -> BinaryIO:
        return self._filesystem.open_output_stream(path, None, _WRITE_BUFFER)

    def _publish(self, temp_path: str, target_path: str) -> None:
        self._make_folder(posixpath.dirname(target_path))
        self._filesystem.move(temp_path, target_path)

    def _set_visibility(self, path: str, public: bool) -> None:
        """No-op: new files keep the file system's default permissions."""


class MountedBucket(FolderBucket):
    """Bucket on a locally mounted file system, where public objects are world-readable files."""

    def children(self, folder: str) -> Iterator[ListingEntry]:
        with contextlib.suppress(FileNotFoundError, NotADirectoryError):
            entries = os.scandir(posixpath.join(self._folder, folder))
            return (self._entry(folder, entry) for entry in entries)
        return iter(())

    def read(self, key: str) -> bytes:
        with open(self._path(key), "rb", buffering=0) as stream:
            return stream.read()

    def grants(self, key: str) -> list[Grant]:
        if not self.exists(key):
            raise FileNotFoundError(key)
        is_world_readable = os.stat(self._path(key)).st_mode & stat.S_IROTH
        return (
            [OWNER_FULL_CONTROL, PUBLIC_READ]
            if is_world_readable
            else [OWNER_FULL_CONTROL]
        )

    def grant_public_read(self, key: str) -> None:
        path = self._path(key)
        if os.path.isdir(path):
            raise FileNotFoundError(key)
        os.chmod(path, os.stat(path).st_mode | stat.S_IRGRP | stat.S_IROTH)

    def _open_draft(self, path: str) -> BinaryIO:
        return open(path, "wb", _WRITE_BUFFER)

    def _publish(self, temp_path: str, target_path: str) -> None:
        # Try the rename first, since the target directory usually exists.
        try:
            os.replace(temp_path, target_path)
        except FileNotFoundError:
            super()._publish(temp_path, target_path)

    def _set_visibility(self, path: str, public: bool) -> None:
        os.chmod(path, 0o644 if public else 0o600)

    @staticmethod
    def _entry(folder: str, entry: os.DirEntry) -> ListingEntry:
        if not entry.is_file():
            return ListingEntry(f"{folder}{entry.name}/")
        return ListingEntry(
            folder + entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
        )


class S3Bucket(Bucket):
    """S3 bucket scoped to ``prefix``. Copies and ACL repairs run server-side."""

    def __init__(self, client: Any, name: str, prefix: str):
        self._client = client
        self._name = name
        self._prefix = prefix

    def exists(self, key: str) -> bool:
        try:
            self._call("head_object", key)
        except FileNotFoundError:
            return False
        return True

    def children(self, folder: str) -> Iterator[ListingEntry]:
        return self._entries(folder, Delimiter="/")

    def read(self, key: str) -> bytes:
        return _call_with_os_errors(self._call("get_object", key)["Body"].read)

    @contextlib.contextmanager
    def create(self, key: str, public: bool) -> Iterator[BinaryIO]:
        upload = _MultipartUpload(
            functools.partial(self._call, key=key), _canned_acl(public)
        )
        try:
            yield upload
            upload.complete()
        except BaseException:
            with contextlib.suppress(OSError):
                upload.abort()
            raise

    def copy_from(
        self, source: "S3Bucket", source_key: str, key: str, public: bool
    ) -> None:
        copy_source = {"Bucket": source._name, "Key": source._prefix + source_key}
        self._call(
            "copy", key, CopySource=copy_source, ExtraArgs={"ACL": _canned_acl(public)}
        )

    def grants(self, key: str) -> list[Grant]:
        return [
            Grant(
                grant["Grantee"].get("Type"),
                grant["Grantee"].get("URI"),
                grant["Permission"],
            )
            for grant in self._call("get_object_acl", key)["Grants"]
        ]

    def grant_public_read(self, key: str) -> None:
        self._call("put_object_acl", key, ACL=_canned_acl(public=True))

    def discard_drafts(self, name: str) -> None:
        for entry in self._entries(f"{INCOMING}/{name}/"):
            self._call("delete_object", entry.key)

    def _call(self, method: str, key: str, **kwargs: Any) -> Any:
        kwargs |= {"Bucket": self._name, "Key": self._prefix + key}
        return _call_with_os_errors(getattr(self._client, method), **kwargs)

    def _entries(self, folder: str, **options: str) -> Iterator[ListingEntry]:
        """Paginate over the keys under a prefix, skipping zero-byte directory markers."""
        options |= {"Bucket": self._name, "Prefix": self._prefix + folder}
        prefix_len = len(self._prefix)
        while True:
            page = _call_with_os_errors(self._client.list_objects_v2, **options)
            yield from (
                ListingEntry(item["Prefix"][prefix_len:])
                for item in page.get("CommonPrefixes", [])
            )
            for item in page.get("Contents", []):
                if item["Size"] or not item["Key"].endswith("/"):
                    modified = (item["LastModified"] - _EPOCH) // dt.timedelta(
                        microseconds=1
                    )
                    yield ListingEntry(item["Key"][prefix_len:], item["Size"], modified)
            if not page["IsTruncated"]:
                return
            options["ContinuationToken"] = page["NextContinuationToken"]


class _MultipartUpload(io.RawIOBase):
    """Writable stream for an S3 multipart upload. Only ``complete`` commits it, not ``close``."""

    def __init__(self, call: Callable[..., Any], acl: str):
        self._call, self._acl = call, acl
        self._waiting = bytearray()
        self._parts = []
        self._id = None

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self._waiting += data
        if len(self._waiting) >= UPLOAD_PART_BYTES << len(self._parts) // 1000:
            self._send_part()
        return len(data)

    def complete(self) -> None:
        if not self._parts:
            self._call("put_object", Body=bytes(self._waiting), ACL=self._acl)
            return
        if self._waiting:
            self._send_part()
        parts = {"Parts": self._parts}
        self._call(
            "complete_multipart_upload", UploadId=self._id, MultipartUpload=parts
        )

    def abort(self) -> None:
        if self._id is not None:
            self._call("abort_multipart_upload", UploadId=self._id)

    def _send_part(self) -> None:
        self._id = (
            self._id or self._call("create_multipart_upload", ACL=self._acl)["UploadId"]
        )
        part_number = len(self._parts) + 1
        body = bytes(self._waiting)
        response = self._call(
            "upload_part", UploadId=self._id, PartNumber=part_number, Body=body
        )
        self._parts.append({"PartNumber": part_number, "ETag": response["ETag"]})
        self._waiting.clear()


def _default_client() -> Any:
    try:
        import boto3
    except ImportError as exc:
        raise ValueError("an s3:// store needs the package boto3") from exc
    return boto3.client("s3")


def _call_with_os_errors(request: Callable[..., Any], **kwargs: Any) -> Any:
    """Make a request, re-raising failures as ``OSError`` with the S3 error code, if any."""
    try:
        return request(**kwargs)
    except Exception as exc:
        code = (getattr(exc, "response", None) or {}).get("Error", {}).get("Code")
        error_type = FileNotFoundError if code in ("404", "NoSuchKey") else OSError
        raise error_type(code or str(exc)) from exc


def _canned_acl(public: bool) -> str:
    return "public-read" if public else "private"


def _is_safe_key(key: str) -> bool:
    return "\0" not in key and not {"", ".", ".."} & set(key.split("/"))

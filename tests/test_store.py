"""Tests for buckets backed by a mounted file system or an object store."""

import itertools
from unittest import mock

import pytest

from airledger import store as store_module
from airledger.formats import FORMATS
from airledger.jobs import objects
from airledger.settings import Archive
from airledger.sources.listing import list_objects
from airledger.store import Store
from tests.builders import collect_sorted_rows, list_stored_files
from tests.fake_s3 import FakeS3
from tests.test_formats import SCHEMA, make_batch, encode

LARGE_PAYLOAD = bytes(range(256)) * 20_000


@pytest.fixture
def remote(monkeypatch):
    monkeypatch.setattr(store_module, "UPLOAD_PART_BYTES", 100)
    return FakeS3()


@pytest.fixture
def remote_bucket(remote):
    return Store("s3://", lambda: remote).bucket("b")


@pytest.fixture(params=["mounted", "object store"])
def bucket(request, tmp_path, remote_bucket):
    mounted_bucket = Store(str(tmp_path / "store")).bucket("b")
    return mounted_bucket if request.param == "mounted" else remote_bucket


def write_large(bucket) -> None:
    with bucket.create("x", public=True) as stream:
        for offset in range(0, len(LARGE_PAYLOAD), 2_000_000):
            stream.write(LARGE_PAYLOAD[offset : offset + 2_000_000])
        stream.write(b"end")


def test_failed_write_preserves_existing_object_and_cleans_up(bucket, remote, tmp_path):
    bucket.put("a/x.gz", b"old", public=True)
    with pytest.raises(RuntimeError), bucket.create("a/x.gz", public=True) as stream:
        stream.write(LARGE_PAYLOAD)
        raise RuntimeError
    assert bucket.read("a/x.gz") == b"old"
    assert (
        len(list_stored_files(tmp_path)) + len(remote.objects) + len(remote.uploads)
        == 1
    )


@pytest.mark.parametrize(
    ("change", "content"),
    [
        (write_large, LARGE_PAYLOAD + b"end"),
        (lambda bucket: bucket.copy_from(bucket, "y", "x", public=True), b"other"),
        (lambda bucket: bucket.grant_public_read("x"), LARGE_PAYLOAD),
    ],
    ids=["write", "copy", "repair"],
)
def test_object_update_is_atomic_when_any_request_fails(
    remote, remote_bucket, change, content
):
    initial_objects = {
        ("b", "x"): (LARGE_PAYLOAD, "private"),
        ("b", "y"): (b"other", "private"),
    }
    remote.objects = dict(initial_objects)
    for remote.fail_at in itertools.count(1):
        remote.requests.clear()
        try:
            change(remote_bucket)
            break
        except OSError as error:
            assert (
                str(error) == "SlowDown"
                and remote.objects == initial_objects
                and not remote.uploads
            )
    assert remote.objects["b", "x"] == (content, "public-read")
    assert "get_object" not in remote.requests


def test_large_object_can_be_copied_onto_itself(bucket):
    bucket.put("x", LARGE_PAYLOAD, public=False)
    assert not bucket.is_public("x")
    bucket.copy_from(bucket, "x", "x", public=True)
    assert bucket.read("x") == LARGE_PAYLOAD and bucket.is_public("x")


def test_bucket_lists_folders_and_discards_only_specified_drafts(bucket):
    for key in ("a/b/c", "a/b/d", "a/e", "ab", "_incoming/mine/1", "_incoming/mine2/1"):
        bucket.put(key, b"12", public=False)
    bucket.discard_drafts("mine")
    assert sorted(entry[:2] for entry in bucket.children("a/")) == [
        ("a/b/", None),
        ("a/e", 2),
    ]
    assert [entry.key for entry in bucket.children("_incoming/")] == [
        "_incoming/mine2/"
    ]
    with pytest.raises(FileNotFoundError):
        bucket.grants("a/b")


@pytest.mark.parametrize("extension", FORMATS)
def test_every_format_supports_streaming_upload(remote_bucket, extension):
    batch = make_batch([(n, f"name {n}", 0.5) for n in range(50)])
    encoder = FORMATS[extension]
    with remote_bucket.create("x", public=True) as stream:
        encoder.write(stream, SCHEMA, [encoder.prepare(batch)], whole=True)
    assert remote_bucket.read("x") == encode(extension, batch)


@pytest.mark.parametrize("key", ["../outside", "/etc/x", "a//b", "a/./b", ""])
def test_mounted_bucket_rejects_path_traversal_and_malformed_keys(tmp_path, key):
    bucket = Store(str(tmp_path)).bucket("b")
    assert not bucket.exists(key)
    with pytest.raises(OSError, match="unusable key"):
        bucket.put(key, b"", public=True)


def test_s3_put_uploads_object_and_acl_in_one_request(remote):
    bucket = Store("s3://real/staging", lambda: remote).bucket("b")
    bucket.put("a//../open", b"1", public=True)
    assert remote.requests == ["put_object"]
    assert remote.objects == {("real", "staging/b/a//../open"): (b"1", "public-read")}


def test_destination_without_uri_scheme_is_rejected_on_cluster():
    with mock.patch.object(store_module, "runs_on_cluster", return_value=True):
        assert (
            Store("file:/mounted/everywhere").uri("b") == "file:/mounted/everywhere/b"
        )
        with pytest.raises(ValueError, match="all executors"):
            Store("/data/buckets")


def test_s3_uris_use_s3a_scheme_for_spark():
    assert Store("s3://").uri("air-archive", "records/") == "s3a://air-archive/records"


@pytest.mark.parametrize(
    ("root", "bucket_name", "file_format"),
    [
        ("/x", "b", "json"),
        ("/x", "b", "xml"),
        ("ftp://x", "b", "csv"),
        ("/x", "", "csv"),
    ],
)
def test_invalid_formats_and_destinations_are_rejected_on_init(
    root, bucket_name, file_format
):
    with pytest.raises(ValueError):
        Archive(Store(root), bucket_name, file_format)


@pytest.mark.parametrize("prefix", ["", "a", "a/", "a/b/c/d", "nothing/here"])
def test_listing_finds_every_object_with_the_prefix(spark, tmp_path, prefix):
    store = Store(str(tmp_path))
    object_sizes = {
        "a/b/c/d/é %20.txt": 3,
        "a/empty": 0,
        "a/_upload.tmp": 1,
        "ab": 2,
        "z/y": 1,
    }
    for key, size in (object_sizes | {"a/_SUCCESS": 0, "a/.empty.crc": 8}).items():
        store.bucket("b").put(key, b"x" * size, public=True)
    listing_df = list_objects(spark, store, "b", prefix, allowance=1)
    expected = sorted(
        item for item in object_sizes.items() if item[0].startswith(prefix)
    )
    assert (
        collect_sorted_rows(
            listing_df.where("last_modified IS NOT NULL"), "key", "size"
        )
        == expected
    )


def test_copying_existing_object_takes_one_request(remote):
    bucket = Store("s3://", lambda: remote).bucket("x")
    bucket.put("old", b"a", public=False)
    assert objects._copy_object(bucket, "old", bucket, "new") == ("copied", None)
    assert objects._copy_object(bucket, "old", bucket, "old") == ("same_path", None)
    assert remote.requests == ["put_object", "copy", "put_object_acl"]
    assert objects._copy_object(bucket, "gone", bucket, "new") == ("present", None)
    remote.fail_at = len(remote.requests) + 1
    with pytest.raises(OSError, match="SlowDown"):
        objects._copy_object(bucket, "old", bucket, "new")


def test_copy_reports_folder_source_as_missing(tmp_path):
    bucket = Store(str(tmp_path)).bucket("x")
    bucket.put("a/b", b"c", public=False)
    for target in ("a", "d"):
        assert objects._copy_object(bucket, "a", bucket, target) == (
            "missing",
            "NoSuchKey",
        )

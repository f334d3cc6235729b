"""Tests for object copies, migrations and audits against real files."""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from airledger.functions import grants, keys
from airledger.jobs import maintenance, objects
from airledger.store import Store
from tests.builders import (
    NOW,
    day,
    make_df,
    make_log_row,
    collect_sorted_rows,
    list_stored_files,
    make_workspace,
)
from tests.fake_s3 import FakeS3, FakeClientError

PLAN_SCHEMA = "from_bucket string, from_key string, to_bucket string, to_key string"


def is_world_readable(path) -> bool:
    return bool(path.stat().st_mode & 0o004)


def make_published_log_row(date: str, key: str, **overrides) -> dict:
    return (
        make_log_row(
            1, date, exported_on=NOW, records=1, key=key, metadata='{"msec": 4}'
        )
        | overrides
    )


def list_public_keys(workspace) -> list[str]:
    public_df = workspace.listing.where(grants.is_public(F.col("grants")))
    return [key for (key,) in collect_sorted_rows(public_df, "key")]


@pytest.fixture
def workspace(spark, tmp_path):
    """Build a workspace that logs three private legacy-layout files: listed, not yet listed, missing."""
    log_rows = [
        make_published_log_row("2023-11-01", "records/csv.gz/country=xa/listed"),
        make_published_log_row(
            "2023-11-02", "s3://air-archive/records/csv.gz/Country=XA/unlisted.csv.gz"
        ),
        make_published_log_row("2023-11-03", "records/csv.gz/country=xa/gone"),
    ]
    listing_rows = [
        ("air-archive", "records/csv.gz/country=xa/listed.csv.gz", 6, NOW, None)
    ]
    legacy_workspace = make_workspace(
        spark, tmp_path, export_logs=log_rows, object_listing=listing_rows
    )
    for name in ("country=xa/listed", "Country=XA/unlisted"):
        legacy_workspace.archive.open().put(
            f"records/csv.gz/{name}.csv.gz", name.encode(), public=False
        )
    return legacy_workspace


def test_copy_objects_uses_initial_store_state_and_is_idempotent(spark, tmp_path):
    store = Store(str(tmp_path / "store"))
    for name in ("a", "b", "same", "old", "done", "stuck"):
        store.bucket("x").put(name, name.encode(), public=False)
    (tmp_path / "store/x/folder").mkdir()
    expected = [
        ("a", "b", "copied"),
        ("b", "a", "copied"),
        ("earlier", "done", "present"),
        ("new", "chained", "missing"),
        ("old", "new", "copied"),
        ("same", "same", "same_path"),
        ("stuck", "fine", "copied"),
        ("stuck", "folder", "failed"),
    ]
    plan_df = make_df(
        spark,
        PLAN_SCHEMA,
        [("x", source, "x", target) for source, target, _ in expected],
    )

    for _ in range(2):
        receipts_df = objects.copy_objects(plan_df, store, str(tmp_path / "journal"))
        assert (
            collect_sorted_rows(receipts_df, "from_key", "to_key", "outcome")
            == expected
        )
        files = list_stored_files(tmp_path)
        assert [files[name].read_text() for name in ("a", "b", "new")] == [
            "b",
            "a",
            "old",
        ]
    public_names = {name for name, path in files.items() if is_world_readable(path)}
    assert public_names == {"a", "b", "fine", "new", "same"}
    assert collect_sorted_rows(objects.get_deletable_sources(receipts_df)) == [
        ("x", "old")
    ]
    assert "old" in files


def test_migration_copies_objects_then_updates_log_keys(workspace, tmp_path):
    assert collect_sorted_rows(maintenance.migrate(workspace), "day", "outcome") == [
        (day("2023-11-01"), "copied"),
        (day("2023-11-02"), "copied"),
        (day("2023-11-03"), "missing"),
    ]
    files = list_stored_files(tmp_path)
    copied_path = files["location-1-20231101.csv.gz"]
    assert (
        is_world_readable(copied_path)
        and copied_path.read_bytes() == files["listed.csv.gz"].read_bytes()
    )
    new_key = keys.daily_key("csv.gz", 1, day("2023-11-01"))
    assert list_public_keys(workspace) == [new_key]
    assert workspace.listing.count() == 2

    migrated_row, _, missing_row = (
        workspace.log.read().orderBy("day").toArrow().to_pylist()
    )
    assert (migrated_row["key"], migrated_row["checked_on"]) == (
        f"s3://air-archive/{new_key}",
        NOW,
    )
    assert json.loads(migrated_row["metadata"]) == {
        "moved_on": NOW.isoformat(),
        "moved_from": "records/csv.gz/country=xa/listed",
    }
    assert (missing_row["key"], missing_row["has_error"]) == (
        "records/csv.gz/country=xa/gone",
        None,
    )
    expected_metadata = {
        "msec": 4,
        "error": True,
        "message": "NoSuchKey",
        "at": NOW.isoformat(),
    }
    assert json.loads(missing_row["metadata"]) == expected_metadata
    assert maintenance.migrate(workspace).isEmpty()


def test_audit_repairs_private_files_and_flags_only_missing_files(workspace, tmp_path):
    assert collect_sorted_rows(
        maintenance.audit(workspace), "day", "outcome", "has_error"
    ) == [
        (day("2023-11-01"), "repaired", False),
        (day("2023-11-02"), "repaired", False),
        (day("2023-11-03"), "missing", True),
    ]
    assert all(map(is_world_readable, list_stored_files(tmp_path).values()))
    assert list_public_keys(workspace) == ["records/csv.gz/country=xa/listed.csv.gz"]
    [(metadata,)] = collect_sorted_rows(
        workspace.log.read().where("has_error"), "metadata"
    )
    assert json.loads(metadata)["message"] == "NoSuchKey"

    assert maintenance.audit(workspace).isEmpty()
    node_audit_df = maintenance.audit(workspace, node=1)
    assert collect_sorted_rows(node_audit_df, "outcome") == [
        ("missing",),
        ("ok",),
        ("ok",),
    ]


def test_audit_uses_store_state_when_listing_is_stale_or_absent(workspace, tmp_path):
    maintenance.audit(workspace, limit=1)
    list_stored_files(tmp_path)["listed.csv.gz"].chmod(0o600)
    later_workspace = replace(workspace, now=NOW + dt.timedelta(hours=1))
    audit_df = maintenance.audit(later_workspace, node=1, limit=1)
    assert collect_sorted_rows(
        audit_df, "outcome", "grants_found", "listed_public", "is_public"
    ) == [("repaired", 1, True, True)]
    assert later_workspace.listing_changes.read().count() == 1

    tables = {
        name: df for name, df in workspace.tables.items() if name != "object_listing"
    }
    no_listing_audit_df = maintenance.audit(
        replace(later_workspace, tables=tables), recheck=True
    )
    assert collect_sorted_rows(no_listing_audit_df, "outcome") == [
        ("missing",),
        ("ok",),
        ("repaired",),
    ]


def test_failed_acl_repair_is_reported_and_does_not_block_other_repairs(spark):
    def create_client():
        client = FakeS3()
        client.objects = {
            (name, "key"): (b"", "private") for name in ("locked", "open")
        }
        original_put_acl = client.put_object_acl

        def put_acl_unless_locked(**request):
            if request["Bucket"] == "locked":
                raise FakeClientError("AccessDenied")
            original_put_acl(**request)

        client.put_object_acl = put_acl_unless_locked
        return client

    objects_df = make_df(
        spark, "bucket string, key string", [("locked", "key"), ("open", "key")]
    )
    receipts_df = objects.make_public(objects_df, Store("s3://", create_client))
    assert collect_sorted_rows(
        receipts_df, "bucket", "outcome", "error", "is_public"
    ) == [
        ("locked", "failed", "AccessDenied", False),
        ("open", "repaired", None, True),
    ]


def test_listing_only_mode_respects_day_and_limit_without_modifying_objects(
    workspace, tmp_path
):
    listing_only_workspace = replace(workspace, listing_only=True)
    assert collect_sorted_rows(
        maintenance.audit(listing_only_workspace, limit=1), "outcome"
    ) == [("repaired",)]
    migration_df = maintenance.migrate(listing_only_workspace, day=day("2023-11-02"))
    assert collect_sorted_rows(migration_df, "outcome") == [("missing",)]
    assert [
        is_world_readable(path) for path in list_stored_files(tmp_path).values()
    ] == [False, False]


def test_grants_are_repaired_only_on_request(workspace, tmp_path):
    key = "records/csv.gz/country=xa/listed.csv.gz"
    assert maintenance.audit_grants(workspace, prefix="other/").isEmpty()
    assert not workspace.listing_changes.exists()
    report_df = maintenance.audit_grants(workspace, key=key, repair=True)
    assert collect_sorted_rows(report_df, "key", "position", "is_public") == [
        (key, 0, False)
    ]
    assert is_world_readable(list_stored_files(tmp_path)["listed.csv.gz"])
    assert list_public_keys(workspace) == [key]


@pytest.mark.parametrize("job", [maintenance.audit, maintenance.migrate])
def test_private_archive_is_never_made_public(workspace, tmp_path, job):
    with pytest.raises(ValueError, match="private"):
        job(replace(workspace, archive=replace(workspace.archive, public=False)))
    assert not any(map(is_world_readable, list_stored_files(tmp_path).values()))

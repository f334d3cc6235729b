"""In-memory fake S3 client with fault injection."""

import datetime as dt
import io

from airledger.functions.grants import ALL_USERS_URI


class FakeClientError(Exception):
    """Exception that exposes an error code in the same format as botocore's ``ClientError``."""

    def __init__(self, code: str):
        self.response = {"Error": {"Code": code}}


class FakeS3:
    """Fake S3 client that fails request number ``fail_at`` (1-based).

    ``objects`` maps ``(bucket, key)`` to ``(content, ACL)``.
    """

    def __init__(self):
        self.objects = {}
        self.uploads = {}
        self.requests = []
        self.fail_at = None

    def __getattr__(self, name):
        def handle_request(Bucket, Key=None, **kwargs):
            self.requests.append(name)
            if len(self.requests) == self.fail_at:
                raise FakeClientError("SlowDown")
            try:
                return getattr(FakeS3, f"_{name}")(self, (Bucket, Key), **kwargs)
            except KeyError:
                raise FakeClientError("404") from None

        return handle_request

    def _head_object(self, name):
        return {"ContentLength": len(self.objects[name][0])}

    def _get_object(self, name):
        return {"Body": io.BytesIO(self.objects[name][0])}

    def _put_object(self, name, Body, ACL):
        self.objects[name] = Body, ACL

    def _delete_object(self, name):
        del self.objects[name]

    def _copy(self, name, CopySource, ExtraArgs):
        self.objects[name] = (
            self.objects[tuple(CopySource.values())][0],
            ExtraArgs["ACL"],
        )

    def _get_object_acl(self, name):
        grants = [{"Grantee": {"Type": "CanonicalUser"}, "Permission": "FULL_CONTROL"}]
        if self.objects[name][1] == "public-read":
            grants.append(
                {
                    "Grantee": {"Type": "Group", "URI": ALL_USERS_URI},
                    "Permission": "READ",
                }
            )
        return {"Grants": grants}

    def _put_object_acl(self, name, ACL):
        self.objects[name] = self.objects[name][0], ACL

    def _create_multipart_upload(self, name, ACL):
        self.uploads[len(self.requests)] = {}, ACL
        return {"UploadId": len(self.requests)}

    def _upload_part(self, name, UploadId, PartNumber, Body):
        self.uploads[UploadId][0][f"tag{PartNumber}"] = Body
        return {"ETag": f"tag{PartNumber}"}

    def _complete_multipart_upload(self, name, UploadId, MultipartUpload):
        parts, acl = self.uploads.pop(UploadId)
        self.objects[name] = (
            b"".join(parts[part["ETag"]] for part in MultipartUpload["Parts"]),
            acl,
        )

    def _abort_multipart_upload(self, name, UploadId):
        del self.uploads[UploadId]

    def _list_objects_v2(self, name, Prefix, Delimiter="\0", ContinuationToken=""):
        """List objects and common prefixes, returning one entry per page."""
        keys = [
            key
            for bucket, key in self.objects
            if bucket == name[0] and key.startswith(Prefix)
        ]
        entries = {
            Prefix + "".join(key[len(Prefix) :].partition(Delimiter)[:2])
            for key in keys
        }
        next_key = min(
            (entry for entry in entries if entry > ContinuationToken), default=None
        )
        page = {"IsTruncated": next_key is not None, "NextContinuationToken": next_key}
        if next_key in keys:
            size = len(self.objects[name[0], next_key][0])
            now = dt.datetime.now(dt.UTC)
            return page | {
                "Contents": [{"Key": next_key, "Size": size, "LastModified": now}]
            }
        return page | {"CommonPrefixes": [{"Prefix": next_key}] if next_key else []}

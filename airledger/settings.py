"""Destination and format settings for the published archive."""

from dataclasses import dataclass

from airledger.formats import file_format
from airledger.store import Bucket, Store

DEFAULT_BUCKET = "air-archive"
DEFAULT_BACKUP_BUCKET = "air-backups"
DEFAULT_FORMAT = "csv.gz"
DEFAULT_BATCH_LIMIT = 500


@dataclass(frozen=True)
class Archive:
    """A bucket of published files. The format and destination are validated on construction."""

    store: Store
    bucket: str = DEFAULT_BUCKET
    file_format: str = DEFAULT_FORMAT
    public: bool = True

    def __post_init__(self):
        file_format(self.file_format)
        self.open()

    def open(self) -> Bucket:
        """Connect to the bucket."""
        return self.store.bucket(self.bucket)

    @property
    def daily_prefix(self) -> str:
        """The key prefix of the daily files in this format."""
        return f"records/{self.file_format}/"

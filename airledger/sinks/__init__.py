"""Writers: named archive files, keyed tables and reports."""

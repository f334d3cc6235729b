"""Command-line entry point: ``python -m airledger --help``."""

from airledger.cli import main

main()

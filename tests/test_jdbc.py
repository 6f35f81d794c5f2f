"""Tests for JDBC reads and writes against an embedded Derby database."""

from datetime import date

import pytest
from shopquay.ingest.snapshot import ingest_snapshot
from shopquay.sources.files import ParquetFolder, read_table
from shopquay.sources.jdbc import JdbcConfig
from tests.helpers import collect_sorted, values


def test_config_has_no_default_credentials_and_repr_hides_password():
    assert JdbcConfig.postgres("db", 5432, "shop").properties() == {
        "driver": "org.postgresql.Driver"
    }
    # Dummy password used only in this test.
    assert "made-up" not in repr(
        JdbcConfig.postgres("db", 5432, "shop", password="made-up")
    )

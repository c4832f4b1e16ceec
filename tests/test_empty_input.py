"""Tests that queries run without error on empty input datasets."""

import pytest

from shoptrail.queries import QUERIES

DATASET_METADATA_QUERIES = ("dataset_readiness_counts", "storage_inventory")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in DATASET_METADATA_QUERIES]
)
@pytest.mark.parametrize("shop", ["empty_shop"], indirect=True)
def test_empty_input_returns_no_rows(result):
    _, actual_rows = result
    assert actual_rows == []

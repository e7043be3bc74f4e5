"""Every job that has reference SQL is compared with DuckDB over the same tables."""

import pytest

from oracle import assert_same
from quarry.plans import  phonebook


def test_daily_merge_equals_current_table(spark):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(phonebook.phonebook_daily_merge(spark, base), base, phonebook.PHONEBOOK_DAILY_MERGE_SQL)

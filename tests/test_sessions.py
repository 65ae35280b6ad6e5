"""Session tables and lookups against DuckDB."""

from __future__ import annotations

import pytest
from starforge.plans import sessions as plans


def test_playlist_is_in_item_order(spark, small_dir):
    items = [r.item_in_session for r in plans.session_playlist(spark, small_dir).collect()]
    assert items == sorted(items) and items


def _text_schema():
    from starforge.specs import EVENT_CSV_SCHEMA
    return EVENT_CSV_SCHEMA

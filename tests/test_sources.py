"""Readers: CSV typing and headers, JSON arrays, JDBC tables, missing and broken inputs."""

import gzip
import os
import tempfile
import uuid


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_command_line_lists_reports():
    from crustline.__main__ import reports

    names = reports()
    assert "daily_revenue" in names and "category_ranking" in names and "_t" not in names

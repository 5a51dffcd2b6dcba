"""The command line runs a report over a folder and can publish it."""

import os
import tempfile

from crustline.__main__ import main
from crustline.plans import store


def test_command_line_prints_and_publishes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert main(["top_category", folder, "--show", "1"]) == 0
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily")
    assert main(["daily_revenue", folder, "--out", out]) == 0
    assert store.read_current(spark, out).count() > 0

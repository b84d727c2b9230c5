import os
import subprocess
import sys
import tempfile

import pytest

from shopstream.__main__ import resolve
from shopstream.plans import comments
from shopstream.streaming import cart_stream


def test_resolve_finds_plan_and_stream_jobs():
    assert resolve("comments.comment_fact") is comments.comment_fact
    assert resolve("streaming.cart_stream.cart_table_stream") is cart_stream.cart_table_stream
    with pytest.raises(SystemExit):
        resolve("comments.no_such_job")


def test_command_line_writes_a_result(data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/counts"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run([sys.executable, "-m", "shopstream", "feed.change_counts_by_day", "--data",
                           os.path.join(data_root, "sf0.001"), "--out", out, "--master", "local[2]"],
                          env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))

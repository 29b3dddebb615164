"""The command-line runner writes a query's result as Parquet."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq


def test_runs_one_query(tables):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stats")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "murmuration", "feed.feed_text_stats", tables, out,
                    "--master", "local[2]"], check=True, cwd=root, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    table = pq.read_table(out)
    assert table.column_names == ["n_posts", "n_words", "n_chars", "avg_words", "avg_chars"]
    assert table.num_rows == 1

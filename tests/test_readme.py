"""Check that the README's Python example runs as written, using a synthetic worklist and page."""

import os
import re
import subprocess
import sys
from pathlib import Path

from tests.support.samples import captures, make_page
from tests.support.tables import write_rows

ROOT = Path(__file__).resolve().parents[1]


def test_readme_example_runs(tmp_path):
    example = re.search(
        r"```python\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )[1]
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "nl.csv").write_text("appln_nr_original;firm\n7;Acme\n")
    write_rows(
        tmp_path / "crawl" / "captures.parquet",
        "captures",
        captures(("NL7", 1, make_page())),
    )

    python_path = os.pathsep.join(
        filter(None, [str(ROOT), os.environ.get("PYTHONPATH")])
    )
    env = os.environ | {"PYTHONPATH": python_path}
    result = subprocess.run(
        [sys.executable, "-c", example],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert "US900" in result.stdout and "Active" in result.stdout

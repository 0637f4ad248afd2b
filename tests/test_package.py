"""The package imports cleanly: no Spark session needed at import, no imports of entry or check code."""

from __future__ import annotations

import pkgutil
import subprocess
import sys
from pathlib import Path

import shopflow

ROOT = Path(shopflow.__file__).resolve().parents[1]


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(shopflow.__path__, "shopflow.")]
    code = "import importlib, sys\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    code += "from pyspark.sql import SparkSession\nassert SparkSession.getActiveSession() is None\n"
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]

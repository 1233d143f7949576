"""Python code that runs in tasks travels by value: a fresh interpreter
without this package on its path can load and run it."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark import cloudpickle

from rivulet.functions.retail import mask_card_text
from rivulet.functions.text import tokenize


def test_task_functions_load_without_the_package():
    blob = cloudpickle.dumps((mask_card_text, tokenize))
    with tempfile.TemporaryDirectory() as d:
        path = os.path.join(d, "fns.pkl")
        with open(path, "wb") as f:
            f.write(blob)
        code = ("import pickle, sys; "
                f"mask, tok = pickle.load(open({path!r}, 'rb')); "
                "assert 'rivulet' not in sys.modules; "
                "print(mask('1234-5678-9012-3456'), tok('a  b c '))")
        env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
        out = subprocess.run([sys.executable, "-c", code], cwd=d, env=env, capture_output=True, text=True,
                             timeout=120)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "xxxx-xxxx-xxxx-3456 ['a', 'b', 'c']"

"""Check that the README example runs as written."""

import re
from pathlib import Path

from tripleloom import llm


def test_readme_example_runs(spark, sample_dir, tmp_path, capsys):
    readme = Path(llm.__file__).with_name("README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": sample_dir, "out_dir": str(tmp_path)})
    assert "shard-" in capsys.readouterr().out

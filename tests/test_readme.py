"""Check that the README examples run as written."""

import re
from pathlib import Path


def test_readme_examples_run(spark, sample_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("tripleloom.build_session", lambda: spark)
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"data_dir": sample_dir, "out_dir": str(tmp_path)}
    for example in examples:
        exec(example, namespace)
        assert "http://example" in capsys.readouterr().out
    assert len(examples) == 3

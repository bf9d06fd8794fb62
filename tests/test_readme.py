import re
from pathlib import Path


def test_first_readme_example_prints_documented_output(spark, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    code, expected_output = re.search(
        r"```python\n(.*?)```\s+```text\n(.*?)```", readme, re.DOTALL
    ).groups()
    exec(code, {})
    assert capsys.readouterr().out.strip() == expected_output.strip()

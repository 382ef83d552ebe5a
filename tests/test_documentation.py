import re
from pathlib import Path

from starloom import catalog
from tests.support import assert_same_rows

ROOT = Path(__file__).parent.parent


def test_readme_examples_run(spark, odd_dir):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    namespace = {}
    for example in re.findall("```python\n(.*?)```", readme, re.DOTALL):
        exec(example.replace('"data/"', repr(odd_dir)), namespace)
    assert_same_rows(
        namespace["tables"]["fact_teachers"], [(1, 1, None), (2, 1, 12), (2, 2, 12)]
    )


def test_every_job_is_documented():
    jobs_doc = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(
        catalog.jobs()
    )

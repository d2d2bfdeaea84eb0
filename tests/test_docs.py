"""Tests that the documentation stays in sync with the code."""

import re
from importlib.resources import files
from pathlib import Path

from strongroom.plans.model_file import ModelFile
from strongroom.shop.jobs import JOBS


def test_readme_lists_all_jobs():
    documented_jobs = re.findall(
        r"^- `(\w+)`:",
        files("strongroom.shop").joinpath("README.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(JOBS)


def test_readme_example_model_is_valid():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search(r"```toml\n(.*?)```", readme, re.DOTALL)[1]
    assert ModelFile.parse(example).model.layers() == [["stage_product"], ["sat_price"]]

"""``python -m reelgrid.llm``: run a text-processing job on a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from reelgrid.command_line import run_command
from reelgrid.llm import jobs
from reelgrid.plans.catalog import get_module_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command("python -m reelgrid.llm", get_module_jobs(jobs), argv)


if __name__ == "__main__":
    main()

"""``python -m reelgrid``: run a rating or spatial job on a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from reelgrid.command_line import run_command
from reelgrid.plans.catalog import get_all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command("python -m reelgrid", get_all_jobs(), argv)


if __name__ == "__main__":
    main()

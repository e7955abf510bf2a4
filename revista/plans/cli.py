"""Positional job arguments: each job takes a fixed list of optional
arguments and exits with status 1 when given more."""

from __future__ import annotations

import sys


def job_arguments(argv: list[str], names: list[str], defaults: dict[str, str], usage: str) -> dict[str, str]:
    """Map positional ``argv`` onto ``names``; missing ones take ``defaults``."""
    if len(argv) > len(names):
        print(f"too many arguments ({len(argv)} > {len(names)})\nusage: {usage}", file=sys.stderr)
        raise SystemExit(1)
    values = dict(defaults)
    values.update(zip(names, argv))
    return values

"""Reference SQL (DuckDB dialect) stating what each job returns, over views named as the tables.

Used as an independent statement of a job's result in tests. Queries whose
result is approximate or has open wording (percentile sketches, reasons,
message text, model coefficients) have no file here, or a file that
states only the exact part.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The SQL text stating the result of job ``name``; another file's name in braces stands for its text."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]\w+)\}", lambda m: load(m[1]), text)


def available() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

"""Reference SQL of the jobs, for DuckDB over the views constituents, gift_summary and gifts.

Each ``.sql`` file beside a job's code states the job's result. It may select
from another job's result by that job's name, and from files whose names start
with an underscore, which hold what several jobs need.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDERS = [Path(__file__).parent / "plans", Path(__file__).parent / "streaming"]


def reference_sql() -> dict[str, str]:
    """The SQL of every job that has some, complete by itself."""
    files = {path.stem: "\n".join(line for line in path.read_text().splitlines() if not line.startswith("--"))
             for folder in FOLDERS for path in sorted(folder.glob("*.sql"))}

    def complete(name: str) -> str:
        text = files[name]
        used = [other for other in files if other != name and re.search(rf"(?i)\b(from|join)\s+{other}\b", text)]
        tables = [f"{other} AS (\n{complete(other)}\n)" for other in used]
        if not tables:
            return text
        own = re.match(r"(?is)\s*with\s+(.*)", text)
        return "WITH " + ", ".join(tables) + (", " + own[1] if own else "\n" + text)

    return {name: complete(name) for name in files if not name.startswith("_")}

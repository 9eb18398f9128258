"""What each query returns, stated independently in plain DuckDB SQL. The tests compare the two.

The statements lie in ``sql`` folders beside the code, one per file, and read the exported tables by
name. ``{{name}}`` stands for the statement of that name as a subquery.
"""

import re
from pathlib import Path


class SqlDefinitions:
    """The statements of this package, and of any further package folders given."""

    def __init__(self, *more_roots: Path):
        roots = (Path(__file__).parent, *more_roots)
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def text(self, name: str) -> str:
        statement = self._files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda use: f"(\n{self.text(use[1])})", statement
        )

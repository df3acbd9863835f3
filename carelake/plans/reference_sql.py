"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

The ``.sql`` files in ``sql/`` beside the jobs are independent statements of what a
job returns over the source tables registered as views under their names. They are
used to test the Spark jobs, never to run them. Placeholders: ``{ws}`` is the set of
characters Python's ``str.strip`` removes, ``{hmac(expr)}`` the HMAC-SHA256 hex of a
text expression under the test key, and ``{name}`` another file's SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

from carelake.functions.text import PY_WHITESPACE
from carelake.functions.tokens import hmac_pads

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _ws_literal() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE) + ")"


def render(name: str, key: bytes) -> str:
    """The SQL of one job with placeholders filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    ipad, opad = hmac_pads(key)

    def hmac_sql(expr: str) -> str:
        return (f"sha256(unhex('{opad.hex()}') || unhex(sha256(unhex('{ipad.hex()}') || "
                f"encode({expr}))))")

    text = re.sub(r"\{hmac\((.*?)\)\}", lambda m: hmac_sql(m.group(1)), text)
    text = text.replace("{ws}", _ws_literal())
    for other in available():
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, render(other, key))
    return text

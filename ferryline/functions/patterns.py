"""Route time patterns.

Routes name the text pattern of their message times. The letters understood are
yyyy (year), MM (month), dd (day), HH (hour), mm and ss (two-digit minute and second),
m and s (unpadded minute and second), SSS (milliseconds) and X (the zone, which is
always UTC and so prints 'Z'). Text in single quotes is literal, and so is every other
character. ``utc_pattern`` rewrites such a pattern into a Spark datetime pattern for
formatting a UTC wall time, quoting everything Spark would otherwise interpret.
"""

from __future__ import annotations

# Letter runs that keep their Spark meaning.
_KNOWN_RUNS = {"yyyy", "MM", "dd", "HH", "mm", "ss", "m", "s", "SSS"}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'" if text else ""


def utc_pattern(pattern: str) -> str:
    """Spark pattern equal to a route pattern when formatting a UTC wall time."""
    out: list[str] = []
    literal: list[str] = []

    def flush() -> None:
        if literal:
            out.append(_quote("".join(literal)))
            literal.clear()

    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "'":
            j = pattern.find("'", i + 1)
            if j < 0:
                literal.append(pattern[i + 1:])
                break
            if j == i + 1:
                literal.append("'")
            else:
                literal.append(pattern[i + 1:j])
            i = j + 1
            continue
        j = i
        while j < n and pattern[j] == ch:
            j += 1
        run = pattern[i:j]
        if run in _KNOWN_RUNS:
            flush()
            out.append(run)
        elif ch == "X":
            literal.append("Z")
        else:
            literal.append(run)
        i = j
    flush()
    return "".join(out)

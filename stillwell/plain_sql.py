"""The ``sql`` folders state in plain DuckDB SQL what the jobs beside them return. The tests compare the two."""

import re
from pathlib import Path

_DEPENDENCIES_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def load_query(name: str) -> str:
    """The file ``<name>.sql`` as one query over the source tables. The files that it ``needs`` become its CTEs."""
    texts: dict[str, str] = {}

    def gather(part: str) -> None:
        (file,) = Path(__file__).parent.glob(f"*/sql/{part}.sql")
        text = file.read_text(encoding="utf-8")
        for line in _DEPENDENCIES_PATTERN.findall(text):
            for needed in line.split(", "):
                gather(needed)
        texts.setdefault(part, text)

    gather(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in texts.items())
        + f"\nSELECT * FROM {name}"
    )

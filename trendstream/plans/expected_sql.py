"""DuckDB SQL stating what each backfill, ingest and serving job returns.

Each ``sql/<job>.sql`` file reads the tables as views named after them.  The
statements are deliberately naive (every post copied into its ten windows,
containment checked against every other match) so that they check the
Spark plans rather than restate them.  A first line ``-- uses: a, b`` puts ``sql/shared/a.sql``
and ``b.sql`` before a statement.
"""

from __future__ import annotations

from importlib import resources


USES = "-- uses: "


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    folder = resources.files("trendstream.plans") / "sql"

    def text(entry) -> str:
        own = entry.read_text(encoding="utf-8")
        first = own.split("\n", 1)[0]
        names = first.removeprefix(USES).split(", ") if first.startswith(USES) else []
        return "".join(text(folder / "shared" / f"{name}.sql") for name in names) + own

    return {entry.name[:-4]: text(entry)
            for entry in folder.iterdir() if entry.name.endswith(".sql")}

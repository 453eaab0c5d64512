"""DuckDB SQL stating what some of the jobs return, one `.sql` file per job
beside the job modules; each reads the raw tables as views of their names.
A file whose first line is `-- over: build_fact_flights` queries `fact`,
which is the fact table's own SQL, given to it as a common table
expression. The test suite runs each next to its Spark job."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


OVER_FACT = "-- over: build_fact_flights"


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every `.sql` file of this package."""
    raw = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as f:
                raw[name[:-4]] = f.read()
    out = {}
    for name, text in raw.items():
        if text.startswith(OVER_FACT):
            text = f"WITH fact AS (\n{raw['build_fact_flights']}\n)\n{text}"
        out[name] = text
    return out

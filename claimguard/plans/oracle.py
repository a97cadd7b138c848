"""DuckDB SQL stating the results of the jobs whose result SQL can state.

Each statement lives in its own ``.sql`` file beside the jobs and reads the
raw tables as views named after them. Shared stages are ``.sql`` files
too and are put in front of a statement as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"

# Stage files each statement builds on, in dependency order.
STAGES = ["clean_inpatient", "clean_outpatient", "clean_beneficiary", "clean_labels", "merged", "provider_features"]


def stage_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def with_stages(body: str, stages=STAGES) -> str:
    ctes = ",\n".join(f"{s} AS (\n{stage_sql(s)}\n)" for s in stages)
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    out = {}
    for f in sorted(HERE.glob("q_*.sql")):
        name = f.stem[2:]
        text = f.read_text()
        out[name] = with_stages(text) if "-- uses stages" in text else text
    return out

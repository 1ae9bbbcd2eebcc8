"""DuckDB reference queries that state what each job returns, for tests.

Each query is the shared prelude ``operators/delivered_inputs.sql`` (body and
loadable rows, dimensions, allocation, ledger, line totals and subtotals,
written independently of the Spark plans: outer-join chains for the
subtotals, exact integer arithmetic for the allocation) followed by the
query's own ``<name>.sql`` file beside the code that computes it.  The input
tables are expected as views named after the delivered tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "operators", _HERE / "plans"]
_PRELUDE = _HERE / "operators" / "delivered_inputs.sql"

# Load-time restriction of the reference query for the historical fact table.
_LEDGER_FILTERS = {"pnl_as_of": "loaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'"}


def reference_sql(name: str) -> str | None:
    """Full DuckDB SQL for the named query, or None when it has no reference query."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            prelude = _PRELUDE.read_text().replace("{ledger_filter}", _LEDGER_FILTERS.get(name, "TRUE"))
            return prelude + "\n" + path.read_text()
    return None

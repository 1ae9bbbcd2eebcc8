"""Small delivered tables built in the tests, footers included."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerline.schemas import SHAPES

LOADED = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def with_footer(table: str, file_name: str, rows: list[dict], loaded=LOADED) -> list[dict]:
    """Number the rows of one file and add its footer rows (blank, total, note)."""
    shape = SHAPES[table]
    out = []
    for i, row in enumerate(rows, start=1):
        out.append({**row, "file_name": file_name, "row_index": i, "loaded_at": loaded})
    n = len(rows)
    if shape.footer_rows == 3:
        total = sum((r.get(shape.amount_column) or 0) for r in rows)
        # Footer rows as a finance system writes them (made up for the tests).
        first_text = "sku_code" if "sku_code" in shape.schema.fieldNames() else "short_brand"
        out.append({"file_name": file_name, "row_index": n + 1, "loaded_at": loaded})
        out.append({first_text: "Total", shape.amount_column: money(total), "file_name": file_name, "row_index": n + 2, "loaded_at": loaded})
        out.append({first_text: "Figures from finance system", "file_name": file_name, "row_index": n + 3, "loaded_at": loaded})
    elif shape.footer_rows == 2:
        out.append({"pl_structure_level_1": "Prepared by controlling", "file_name": file_name, "row_index": n + 1})
        out.append({"gl_code_sap": "Version 1", "file_name": file_name, "row_index": n + 2})
    return out


def frame(spark, table: str, rows: list[dict]):
    schema = SHAPES[table].schema
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write the given tables as a delivered folder (one Parquet dataset each)."""
    for table, rows in tables.items():
        frame(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    return folder

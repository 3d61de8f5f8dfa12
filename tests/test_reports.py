"""Reports whose output has a free-form part, checked on the stored tables."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

import duckdb

from basketflow.plans import analytics as A

BAD_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, value, regexp_replace(value, '\\r$', '') AS v FROM order_lines_raw)
SELECT file_name, line_no, value FROM l
WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+,[+-]?[0-9]+(,.*)?', 's')
           AND TRY_CAST(split_part(v, ',', 1) AS BIGINT) IS NOT NULL
           AND TRY_CAST(split_part(v, ',', 2) AS BIGINT) IS NOT NULL)
"""


def test_duplicate_names_match_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.name_key: list(r.product_ids) for r in A.duplicate_product_names(spark, root).collect()}
    groups = defaultdict(set)
    for pid, name in spark.read.parquet(f"{root}/products.parquet").select("product_id", "product_name").collect():
        key = " ".join(unicodedata.normalize("NFC", name).split()).casefold()
        groups[key].add(pid)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    assert got == want and len(got) > 0

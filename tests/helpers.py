"""Builders of small listing tables for the unit tests."""

from __future__ import annotations

from kvartal import schemas as S


def log_rows(spark, rows: list[dict]):
    """A listing log from partial dicts; missing columns are null, ingest_seq defaults to the position."""
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in S.LOG_COLUMNS}
        row["ingest_seq"] = i
        row["date_scraped"] = "2026-05-02"
        row.update(r)
        full.append(tuple(row[c] for c in S.LOG_COLUMNS))
    return spark.createDataFrame(full, S.LOG_SCHEMA)


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")

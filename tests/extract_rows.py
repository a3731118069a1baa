"""Builders of small delivered extracts for tests (all values are made up)."""

from procura.sources.extracts import stage
from procura.sources.schemas import EXTRACTS, extract_text_schema


def extract(spark, name, rows):
    """A staged extract from dicts of upper-case fields; REC_NO defaults to the row position."""
    cols = ["REC_NO"] + [c for c, _ in EXTRACTS[name]]
    data = []
    for i, r in enumerate(rows):
        r = {"REC_NO": i + 1, **r}
        data.append(tuple(r.get(c) for c in cols))
    raw = spark.createDataFrame(data, extract_text_schema(name))
    return stage(raw, name)

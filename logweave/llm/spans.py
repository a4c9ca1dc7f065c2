"""Typed spans found in texts: shared by the scans for personal data and secrets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                             ("end", pa.int32()), ("value", pa.string())]))


def find_spans(docs: DataFrame, scanner: Callable[[], Callable[[str], list[Span]]],
               kinds: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """``(id, spans)`` for every row; spans are ordered by start, then by kind as in ``kinds``.

    ``scanner`` is called once per task and gives the function that finds the
    spans of one text.  Null texts count as empty.
    """
    order = {kind: i for i, kind in enumerate(kinds)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner()
        for batch in batches:
            found = []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = sorted(find(text), key=lambda s: (s[1], order[s[0]], s[2]))
                found.append([{"kind": k, "start": a, "end": b, "value": text[a:b]} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, _SPANS)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, "
             "spans array<struct<kind:string,start:int,end:int,value:string>>")


def positions(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    ), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def summarize(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per row the number of spans of each of ``kinds``, a digest of those, and all spans as text."""
    only = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("id").alias("doc_id"),
        *[_count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(positions(only), 256).alias("base_sha256"),
        positions(F.col("spans")).alias("spans"),
    )

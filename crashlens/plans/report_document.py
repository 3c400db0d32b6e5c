"""The combined report: all ten answers in one nested record, written as
one JSON document.

Each answer is reduced to a single row and column: scalar answers stay a
count, list answers become an array of records sorted by a key carried in
each record, and the single-record answer 5 becomes a record or NULL. The ten
one-column rows are stacked and folded into one row by a global
aggregation, so no cross join is needed.

The report row is checkpointed before anything is written: if an analysis
fails, the earlier report is still in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.report import ANALYSES
from crashlens.sources.extracts import EXTRACT_COLUMNS
from crashlens.sources.storage import write_json

SCALAR = {1, 2, 4, 9}
SINGLE_RECORD = {5}
# Columns that order each list answer (its key columns); count comes first.
LIST_KEYS = {3: ["VEH_MAKE_ID"], 6: ["VEH_MAKE_ID"], 7: ["VEH_BODY_STYL_ID"], 8: ["DRVR_ZIP"], 10: ["VEH_MAKE_ID"]}


def column_name(number: int) -> str:
    return f"Analysis {number} result"


def _as_cell(number: int, answer: DataFrame) -> DataFrame:
    name = column_name(number)
    if number in SCALAR:
        return answer.select(F.col("count").alias(name))
    if number in SINGLE_RECORD:
        return answer.agg(F.first(F.struct(*answer.columns), ignorenulls=True).alias(name))
    fields = answer.columns
    # Each record carries its sort key in front; sorting the collected
    # records orders the list: count descending (except analysis 7, one row
    # per body style, ordered by body style), then key ascending, NULL last.
    key = []
    if number != 7:
        key.append((-F.col("count")).alias("_neg_count"))
    for k in LIST_KEYS[number]:
        key += [F.col(k).isNull().alias(f"_null_{k}"), F.col(k).alias(f"_key_{k}")]
    ordered = F.sort_array(F.collect_list(F.struct(F.struct(*key).alias("_order"), *fields)))
    return answer.agg(F.transform(ordered, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(name))


@contextmanager
def parsed_once(tables: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """``tables``, read from text, with the report's columns of vehicles and
    persons kept typed on the executors' disks until the block ends. The
    analyses scan both many times, and each scan of a text file parses all of it."""
    kept = {
        name: tables[name].select([c for c, _, required in EXTRACT_COLUMNS[name] if required]).persist(StorageLevel.DISK_ONLY)
        for name in ("units", "primary_person")
    }
    try:
        for table in kept.values():
            table.count()  # stores it, before several scans could each start to parse it
        yield tables | kept
    finally:
        for table in kept.values():
            table.unpersist()


def build_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row, one column per analysis ("Analysis N result")."""
    cells = [_as_cell(n, fn(tables)) for n, (_, fn) in sorted(ANALYSES.items())]
    stacked = cells[0]
    for c in cells[1:]:
        stacked = stacked.unionByName(c, allowMissingColumns=True)
    return stacked.agg(*[F.first(column_name(n), ignorenulls=True).alias(column_name(n)) for n in sorted(ANALYSES)])


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Materialise the report row (checkpoint), then replace the document at
    ``path`` with it: one JSON object in one file, NULL answers kept."""
    ready = report.checkpoint(eager=True)
    write_json(ready, path, single_file=True)
    return ready


def list_answers(document: DataFrame) -> DataFrame:
    """The report document as one row per record of each answer: analysis,
    position (from 1, in the document's order), label (make, state, postal
    code or body style), ethnicity (analysis 7) and count."""
    def record(number: int, position: Column, answer: Column, label: str | None, ethnicity: bool = False) -> Column:
        text = lambda name: (answer[name] if name else F.lit(None)).cast("string")
        return F.struct(
            F.lit(number).alias("analysis"), position.cast("int").alias("position"), text(label).alias("label"),
            text("PRSN_ETHNICITY_ID" if ethnicity else None).alias("ethnicity"),
            (answer if number in SCALAR else answer["count"]).cast("long").alias("count"))

    def records(number: int, answer: Column) -> Column:
        return F.transform(answer, lambda r, i: record(number, i + 1, r, LIST_KEYS[number][0], number == 7))

    answers = []
    for n in sorted(ANALYSES):
        answer = F.col(f"`{column_name(n)}`")
        if n in LIST_KEYS:
            answers.append(records(n, answer))
        else:
            one = F.array(record(n, F.lit(1), answer, "state" if n in SINGLE_RECORD else None))
            answers.append(F.when(answer.isNotNull(), one))
    return document.select(F.explode(F.array(*answers)).alias("answer")).select(F.inline("answer"))

"""A landing file whose lines arrive in pieces is judged once, when it is whole."""

from __future__ import annotations

import datetime as dt

from salesmart.schemas import SALE_COLUMNS
from salesmart.streaming import pieces
from salesmart.streaming.marts import read_stream
from salesmart.streaming.replay import append_slices

START = dt.datetime(2025, 3, 1, 9, 0)
HEADER = ",".join(SALE_COLUMNS)
SCHEMA = "path string, file_name string, arrived_at timestamp, line_number int, text string"


def sale_line(price: str = "2.50") -> str:
    """A made-up sale, its fields in the order of the header."""
    values = {"sales_date": "2025-03-01", "product_name": "tea", "price": price, "total_cost": "2.50"}
    return ",".join(values.get(c, "1") for c in SALE_COLUMNS)


def test_file_is_judged_once_over_batches_and_restarts(spark, scratch):
    source = f"{scratch}/source"

    def arrive(*rows):
        """Land (file, minute, line number, text) rows, then start the stream and stop it again."""
        lines = [(f"in/{f}", f, START + dt.timedelta(minutes=m), n, t) for f, m, n, t in rows]
        append_slices(spark.createDataFrame(lines, SCHEMA), source, ["arrived_at"])
        stream = read_stream(spark, source, spark.createDataFrame([], SCHEMA).schema)
        pieces.run_pieces(stream, f"{scratch}/checkpoint", f"{scratch}/closed")
        found = pieces.piece_verdicts(spark, f"{scratch}/closed").collect()
        return {r["file_name"]: (r["is_valid"], r["line_count"], r["reason"]) for r in found}

    # The header of a.csv comes after some of its lines; b.csv is whole at once.
    assert arrive(("a.csv", 0, 3, sale_line("dear")), ("b.csv", 1, 1, HEADER), ("b.csv", 1, 2, sale_line())) == {}
    assert arrive(("a.csv", 8, 1, HEADER), ("notes.txt", 9, 1, "no sales")) == {}
    # b.csv has been quiet for over ten minutes by now, a.csv has not.
    good = {"b.csv": (True, 2, None)}
    assert arrive(("a.csv", 16, 2, sale_line()), ("c.csv", 16, 1, "")) == good
    last = START + dt.timedelta(minutes=16)
    append_slices(pieces.heartbeat(spark, last), source, ["arrived_at"])
    whole = good | {"a.csv": (False, 3, "type"), "c.csv": (False, 1, "schema")}
    assert arrive(("d.csv", 40, 1, HEADER)) == whole


def test_nothing_arrived(spark, scratch):
    assert pieces.piece_verdicts(spark, f"{scratch}/none").count() == 0

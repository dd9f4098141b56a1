"""Reading a real landing folder gives the same verdicts as the table model."""

from __future__ import annotations

from salesmart.operators import validate
from salesmart.sources.landing_folder import landing_zone
from tests.test_golden import EXPECTED, LANDING


def _write(folder, crlf_names=("good.csv",)):
    # Made-up landing files for the test, one of them with CRLF line endings.
    for name, content in LANDING.items():
        sep = "\r\n" if name in crlf_names else "\n"
        (folder / name).write_bytes((sep.join(content) + (sep if content else "")).encode())


def test_folder_verdicts_match(spark, tmp_path):
    root = tmp_path / "landing" / "2024" / "01"
    root.mkdir(parents=True)
    _write(root)
    files, lines = landing_zone(spark, str(tmp_path / "landing"))
    names = {r["file_name"]: r["size_bytes"] for r in files.collect()}
    assert set(names) == set(LANDING)
    assert names["empty.csv"] == 0
    got = {r["path"].rsplit("/", 1)[1]: r["errors"]
           for r in validate.csv_verdicts(files, lines).collect()}
    assert got == EXPECTED


def test_folder_line_numbers_follow_the_file(spark, tmp_path):
    root = tmp_path / "landing"
    root.mkdir()
    # A made-up file long enough to span several input splits.
    body = ["customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost"]
    body += [f"{i},10,tea,2024-01-02,7,1.00,1,1.00" for i in range(1, 60001)]
    (root / "long file.csv").write_text("\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        _, lines = landing_zone(spark, str(root))
        rows = lines.where("line_number > 1").selectExpr(
            "line_number", "cast(split(text, ',')[0] as int) as cid").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 60000
    assert all(r["line_number"] == r["cid"] + 1 for r in rows)
    assert all(p.endswith("long file.csv") for p in
               [r["path"] for r in lines.select("path").distinct().collect()])


def test_watching_a_folder_loads_each_valid_file_once(spark, tmp_path):
    from salesmart.streaming.landing import ingested_rows, watch_folder
    from salesmart.plans.streams import INGESTED_SCHEMA

    root = tmp_path / "incoming"
    root.mkdir()
    first = {k: v for k, v in LANDING.items() if k in ("good.csv", "missing.csv")}
    later = {k: v for k, v in LANDING.items() if k in ("extra.csv", "reordered.csv", "null_price.csv")}
    for name, content in first.items():
        (root / name).write_text("\n".join(content) + "\n")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    watch_folder(spark, str(root), ck, sink)
    for name, content in later.items():
        (root / name).write_text("\n".join(content) + "\n")
    watch_folder(spark, str(root), ck, sink)
    watch_folder(spark, str(root), ck, sink)
    rows = ingested_rows(spark, sink, INGESTED_SCHEMA).collect()
    loaded = sorted(r["path"].rsplit("/", 1)[1] for r in rows)
    assert loaded == ["extra.csv", "good.csv", "reordered.csv"]
    assert all(r["line_number"] == 2 and r["customer_id"] == "1" and r["price"] == "10.00"
               for r in rows)

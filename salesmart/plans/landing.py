"""Named queries over the landing zone: inventory, validation, quarantine,
reading sale lines by header name, conformance and new sale ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.csvtext import NULL_TOKENS
from salesmart.operators import conform, ids, validate
from salesmart.schemas import SALE_COLUMNS
from salesmart.session import run_dir
from salesmart.sinks.files import write_quarantine
from salesmart.sources.tables import landing, max_id, sale_facts

# --- inventory and validation ----------------------------------------------


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing object, empty files included; no file contents are read."""
    files, _ = landing(spark, folder)
    return files.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def landing_file_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing object with whether it is a sales CSV by name."""
    files, _ = landing(spark, folder)
    return validate.split_objects(files)


def csv_readable(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each sales CSV has a non-empty first line."""
    files, lines = landing(spark, folder)
    return validate.file_headers(validate.csv_objects(files), lines).select("path", "readable")


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and extra header columns of each sales CSV."""
    files, lines = landing(spark, folder)
    report = validate.header_report(validate.file_headers(validate.csv_objects(files), lines))
    return report.select("path", "is_valid", "missing", "extra")


def landing_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null tokens per sales CSV with a complete header and per sale column."""
    files, lines = landing(spark, folder)
    return validate.null_counts(files, lines)


def landing_numeric_check(spark: SparkSession, folder: str) -> DataFrame:
    """Price and quantity values that are null or not numbers, per file."""
    files, lines = landing(spark, folder)
    return validate.numeric_checks(files, lines)


def file_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each sales CSV, listing errors in check order."""
    files, lines = landing(spark, folder)
    return validate.csv_verdicts(files, lines).select("path", "is_valid", "errors")


def landing_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales CSV: data lines, distinct lines and lines repeated in the file."""
    files, lines = landing(spark, folder)
    return validate.repeated_lines(files, lines)


def quarantine_manifest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rejected sales CSVs with reason and error key; their raw lines are
    written under ``target`` (a new run folder by default), one folder per
    reason.  Landing files stay in place."""
    files, lines = landing(spark, folder)
    verdict = validate.csv_verdicts(files, lines)
    manifest = validate.quarantine_manifest(verdict)
    out = target or run_dir(spark, "quarantine")
    write_quarantine(lines, manifest, out)
    return spark.read.parquet(f"{out}/manifest")


# --- reading sale lines -------------------------------------------------------


def csv_scan_multi(spark: SparkSession, folder: str) -> DataFrame:
    """All sale lines of complete-header CSVs as text, bound by column name."""
    files, lines = landing(spark, folder)
    return conform.sale_text_rows(files, lines)


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """All sale lines of complete-header CSVs typed to the sales schema."""
    files, lines = landing(spark, folder)
    return conform.typed_rows(conform.sale_text_rows(files, lines))


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """All sale lines of complete-header CSVs, each column typed by inference
    from all of its values (integer, then decimal number, then date, else
    text), like a CSV reader with schema inference but over every row."""
    files, lines = landing(spark, folder)
    return conform.inferred_rows(conform.sale_text_rows(files, lines))


def conform_sales_types(spark: SparkSession, folder: str) -> DataFrame:
    """Landed values that do not fit the stored column types, one per field."""
    files, lines = landing(spark, folder)
    return conform.unfit_fields(conform.sale_text_rows(files, lines, empty_as_null=False))


def assign_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New sale ids for landed lines, continuing the stored id sequence."""
    files, lines = landing(spark, folder)
    data = (
        lines.where(F.col("line_number") > 1)
        .join(validate.complete_headers(files, lines).select("path"), "path", "left_semi")
        .select("path", F.col("line_number").cast("int"))
    )
    start = max_id(sale_facts(spark, folder)).first()["max_id"]
    return ids.sequential_ids(data, ["path", "line_number"], start).select(
        "path", "line_number", "id"
    )


# --- reference SQL -------------------------------------------------------------

_REQUIRED = "[" + ", ".join(f"'{c}'" for c in SALE_COLUMNS) + "]"
_TOKENS = "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + "]"
_COLS = ", ".join(f"('{c}', {i})" for i, c in enumerate(SALE_COLUMNS, 1))
_IS_NULL = f"(value IS NULL OR list_contains({_TOKENS}, value))"
_IS_NUMBER = (
    r"(regexp_matches(trim(value), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') "
    r"OR regexp_matches(trim(value), '(?i)^[+-]?(inf|infinity)$'))"
)

LANDING_CTES = f"""
parsed AS (
    SELECT path, line_number, text,
           list_transform(
               regexp_extract_all(',' || regexp_replace(text, '\\r$', ''),
                                  ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                         THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                         ELSE f END) AS fields
    FROM landing_lines),
csv_files AS (SELECT path, file_name FROM landing_files WHERE ends_with(file_name, '.csv')),
headers AS (
    SELECT c.path, c.file_name, p.path IS NOT NULL AS has_lines, p.fields AS header,
           coalesce(list_filter({_REQUIRED}, lambda x: NOT list_contains(p.fields, x)), [])
               AS missing,
           coalesce(list_filter(p.fields, lambda x: NOT list_contains({_REQUIRED}, x)), []) AS extra
    FROM csv_files c LEFT JOIN parsed p ON p.path = c.path AND p.line_number = 1),
complete AS (SELECT * FROM headers WHERE has_lines AND len(missing) = 0),
cols(col, ord) AS (VALUES {_COLS}),
cells AS (
    SELECT d.path, d.line_number, k.col, k.ord,
           d.fields[list_position(c.header, k.col)] AS value
    FROM parsed d JOIN complete c ON c.path = d.path CROSS JOIN cols k
    WHERE d.line_number > 1),
counts AS (
    SELECT cp.path, k.col, k.ord,
           count(x.line_number) FILTER (WHERE {_IS_NULL}) AS null_count,
           count(x.line_number) FILTER (WHERE {_IS_NULL} OR NOT {_IS_NUMBER}) AS bad_count
    FROM complete cp CROSS JOIN cols k
    LEFT JOIN cells x ON x.path = cp.path AND x.col = k.col
    GROUP BY cp.path, k.col, k.ord),
messages AS (
    SELECT path,
           list(CASE WHEN null_count > 0
                     THEN 'Column ''' || col || ''' has ' || null_count || ' null values' END
                ORDER BY ord) AS null_messages,
           sum(null_count) AS nulls,
           max(bad_count) FILTER (WHERE col = 'price') AS price_bad,
           max(bad_count) FILTER (WHERE col = 'quantity') AS quantity_bad
    FROM counts GROUP BY path),
verdicts AS (
    SELECT h.path, h.file_name, h.has_lines, h.missing, m.nulls,
           CASE WHEN NOT h.has_lines THEN ['No columns to parse from file']
                WHEN len(h.missing) > 0 THEN
                    ['Missing mandatory columns: ['
                     || array_to_string(
                            list_transform(h.missing, lambda x: '''' || x || ''''), ', ')
                     || ']']
                ELSE list_filter(list_concat(m.null_messages, [
                         CASE WHEN m.price_bad > 0 THEN 'Invalid price values detected' END,
                         CASE WHEN m.quantity_bad > 0 THEN 'Invalid quantity values detected' END
                     ]), lambda x: x IS NOT NULL) END AS errors
    FROM headers h LEFT JOIN messages m USING (path))
"""

FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, size_bytes, modified_at
FROM landing_files
"""

LANDING_FILE_SPLIT_SQL = """
SELECT path, file_name, coalesce(ends_with(file_name, '.csv'), false) AS is_csv
FROM landing_files
"""

CSV_READABLE_SQL = """
SELECT f.path, coalesce(length(regexp_replace(l.text, '\\r$', '')) > 0, false) AS readable
FROM landing_files f LEFT JOIN landing_lines l ON l.path = f.path AND l.line_number = 1
WHERE ends_with(f.file_name, '.csv')
"""

HEADER_CHECK_SQL = f"""
WITH {LANDING_CTES}
SELECT path, has_lines AND len(missing) = 0 AS is_valid, missing, extra FROM headers
"""

LANDING_NULL_COUNTS_SQL = f"""
WITH {LANDING_CTES}
SELECT path, col AS column_name, null_count FROM counts
"""

LANDING_NUMERIC_CHECK_SQL = f"""
WITH {LANDING_CTES}
SELECT path, col AS column_name, bad_count, bad_count > 0 AS flagged FROM counts
WHERE col IN ('price', 'quantity')
"""

FILE_VERDICT_SQL = f"""
WITH {LANDING_CTES}
SELECT path, len(errors) = 0 AS is_valid, errors FROM verdicts
"""

QUARANTINE_MANIFEST_SQL = f"""
WITH {LANDING_CTES},
reasons AS (
    SELECT path, file_name,
           CASE WHEN NOT has_lines OR len(missing) > 0 THEN 'schema'
                WHEN nulls > 0 THEN 'nulls' ELSE 'type' END AS reason
    FROM verdicts WHERE len(errors) > 0)
SELECT r.path, r.reason,
       'errors/' || CASE WHEN contains(r.file_name, '.')
                         THEN regexp_replace(r.file_name, '\\.([^.]*)$',
                                             '_ERROR_' || r.reason || '.\\1')
                         ELSE r.file_name || '_ERROR_' || r.reason END AS error_key,
       (SELECT count(*) FROM landing_lines l WHERE l.path = r.path) AS line_count
FROM reasons r
"""


def _text_value(col: str) -> str:
    return f"max(CASE WHEN col = '{col}' THEN nullif(value, '') END) AS {col}"


_SCAN_ROWS = f"""
SELECT path, line_number, {", ".join(_text_value(c) for c in SALE_COLUMNS)}
FROM cells GROUP BY path, line_number
"""

CSV_SCAN_MULTI_SQL = f"WITH {LANDING_CTES} {_SCAN_ROWS}"


def _typed_sql(col: str, value: str, int_digits: int = 16) -> str:
    t = f"trim({value})"
    if col in ("customer_id", "store_id", "sales_person_id", "quantity"):
        kind = "BIGINT" if col != "quantity" else "INTEGER"
        return rf"CASE WHEN regexp_matches({t}, '^[+-]?\d+$') THEN TRY_CAST({t} AS {kind}) END"
    if col in ("price", "total_cost"):
        pattern = rf"^[+-]?(\d{{1,{int_digits}}}(\.\d{{0,2}})?|\.\d{{1,2}})$"
        return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"
    if col == "sales_date":
        return (
            rf"CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}$') "
            f"THEN TRY_CAST({t} AS DATE) END"
        )
    return value


CSV_SCAN_TYPED_SQL = f"""
WITH {LANDING_CTES}, text_rows AS ({_SCAN_ROWS})
SELECT path, line_number, {", ".join(_typed_sql(c, c) + " AS " + c for c in SALE_COLUMNS)}
FROM text_rows
"""

def _fits_sql(col: str) -> str:
    if col == "product_name":
        return "length(value) <= 255"
    return f"({_typed_sql(col, 'value', 8)}) IS NOT NULL"


_FITS = " ".join(f"WHEN '{c}' THEN {_fits_sql(c)}" for c in SALE_COLUMNS)

CONFORM_SALES_TYPES_SQL = f"""
WITH {LANDING_CTES}
SELECT path, line_number, col AS column_name, value FROM cells
WHERE trim(value) <> '' AND NOT (CASE col {_FITS} END)
"""

ASSIGN_SALE_IDS_SQL = f"""
WITH {LANDING_CTES}
SELECT d.path, d.line_number,
       (SELECT coalesce(max(id), 0) FROM sale_facts)
           + row_number() OVER (ORDER BY d.path, d.line_number) AS id
FROM parsed d JOIN complete c ON c.path = d.path
WHERE d.line_number > 1
"""

LANDING_REPEATED_LINES_SQL = """
WITH data AS (
    SELECT l.path, regexp_replace(l.text, '\\r$', '') AS t
    FROM landing_lines l JOIN landing_files f ON f.path = l.path
    WHERE l.line_number > 1 AND ends_with(f.file_name, '.csv')),
per_line AS (SELECT path, t, count(*) AS n FROM data GROUP BY path, t)
SELECT path, CAST(sum(n) AS BIGINT) AS data_lines, count(*) AS distinct_lines,
       CAST(sum(n - 1) AS BIGINT) AS repeated_lines
FROM per_line GROUP BY path
"""

"""Raw text feeds to typed rows, with every line judged and nothing thrown.

A line is classified once (blank, header, short, parse error, accepted) by
native expressions; accepted lines become typed rows, rejected ones go to a
quarantine table with their file, line number and reason, and the per-file
audit counts come from the same classification, so the three always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.temporal import parse_trip_time

# Raw trip fields in feed order, with the type each parses to.
TRIP_FIELDS = [
    ("vendor_id", "text"), ("pickup_ts", "time"), ("dropoff_ts", "time"),
    ("passenger_count", "int"), ("trip_distance", "double"),
    ("pickup_lon", "double"), ("pickup_lat", "double"),
    ("rate_code", "text"), ("store_and_fwd", "text"),
    ("dropoff_lon", "double"), ("dropoff_lat", "double"),
    ("payment_type", "text"), ("fare_amount", "double"), ("extra", "double"),
    ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"),
]
TRIP_LINE_COLUMNS = ["source_file", "line_no"] + [n for n, _ in TRIP_FIELDS]

# Inspection register fields in export order, with their types.
INSPECTION_FIELDS = [
    ("restaurant_id", "text"), ("name", "text"), ("borough", "text"), ("building", "text"),
    ("street", "text"), ("zipcode", "text"), ("phone", "text"), ("cuisine", "text"),
    ("inspection_date", "date"), ("action", "text"), ("violation_code", "text"),
    ("violation_description", "text"), ("critical_flag", "text"), ("score", "int"),
    ("grade", "text"), ("grade_date", "date"), ("record_date", "date"), ("inspection_type", "text"),
]
INSPECTION_LINE_COLUMNS = ["source_file", "line_no"] + [n for n, _ in INSPECTION_FIELDS]


def _empty_to_null(v: Column) -> Column:
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


# Numbers as a meter writes them; casts alone would also take 'NaN', 'Infinity' and '11.0f'.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _parse_trip_field(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, failed) for one raw trip field; an empty field is NULL, not a failure."""
    v = _empty_to_null(F.trim(raw))
    if kind == "text":
        return v, F.lit(False)
    if kind == "time":
        v = _empty_to_null(F.trim(F.regexp_replace(F.coalesce(raw, F.lit("")), r"[()]", "")))
        parsed = parse_trip_time(v)
    elif kind == "int":
        parsed = v.try_cast("int")
    else:
        parsed = F.when(v.rlike(DECIMAL), v.try_cast("double"))
    return parsed, v.isNotNull() & parsed.isNull()


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Judge every trip line: status is blank, header, short, parse or accepted.

    Keeps source_file, line_no, the line without its trailing carriage return,
    and the 19 typed fields (NULL unless accepted).
    """
    line = F.regexp_replace(F.col("line"), "\r$", "")
    t = lines.select("source_file", "line_no", line.alias("text"))
    # Split once into a column; the parse below reads fields from it.
    t = t.withColumn("fields", F.split(F.col("text"), ",", -1))
    fields = F.col("fields")
    parsed, failures = [], []
    for i, (name, kind) in enumerate(TRIP_FIELDS):
        value, failed = _parse_trip_field(F.get(fields, i), kind)
        parsed.append(value.alias(name))
        failures.append(failed)
    any_failed = F.lit(False)
    for f in failures:
        any_failed = any_failed | f
    status = (
        F.when(F.col("text").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.lower(F.col("text")).contains("vendor"), F.lit("header"))
        .when(F.size(fields) < len(TRIP_FIELDS), F.lit("short"))
        .when(any_failed, F.lit("parse"))
        .otherwise(F.lit("accepted"))
    )
    judged = t.select("source_file", "line_no", "text", status.alias("status"), *parsed)
    return judged


def accepted_trip_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("status") == "accepted").select(*TRIP_LINE_COLUMNS)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Quarantine rows: file, line number, the line and why it was rejected."""
    return judged.filter(~F.col("status").isin("accepted", "blank", "header")).select(
        "source_file", "line_no", F.col("text").alias("line"), F.col("status").alias("reason")
    )


def trip_lines_audit(judged: DataFrame) -> DataFrame:
    """Per file: lines, blank, headers, accepted, rejected_short and rejected_parse."""

    def n(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    agg = judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), n("blank"), n("header"), n("accepted"), n("short"), n("parse")
    )
    return agg.select(
        "source_file", "lines", "blank", F.col("header").alias("headers"), "accepted",
        F.col("short").alias("rejected_short"), F.col("parse").alias("rejected_parse"),
    ).orderBy("source_file")


def _with_header_flag(lines: DataFrame) -> DataFrame:
    """Flag every line that equals its file's first line.

    Lines meet the headers by file and text, so a large file spreads over all tasks.
    """
    headers = lines.groupBy("source_file").agg(F.min_by("line", "line_no").alias("line"))
    return lines.join(headers.withColumn("is_header", F.lit(True)), ["source_file", "line"], "left")


def _typed_inspection(value: Column, kind: str) -> tuple[Column, Column]:
    v = _empty_to_null(value)
    if kind == "text":
        return v, F.lit(False)
    parsed = F.try_to_date(v, "MM/dd/yyyy") if kind == "date" else v.try_cast("int")
    return parsed, v.isNotNull() & parsed.isNull()


def _judge_inspections(lines: DataFrame, fields: Column, count_ok: Column, reason_count: str,
                       cuisine: Column | None, fixed_from_end: bool) -> DataFrame:
    n = len(INSPECTION_FIELDS)
    typed, failures = [], []
    for i, (name, kind) in enumerate(INSPECTION_FIELDS):
        if fixed_from_end and i >= 8:
            raw = F.try_element_at(fields, F.lit(i - n))
        elif name == "cuisine" and cuisine is not None:
            raw = cuisine
        else:
            raw = F.get(fields, i)
        value, failed = _typed_inspection(raw, kind)
        typed.append(value.alias(name))
        failures.append(failed)
    any_failed = F.lit(False)
    for f in failures:
        any_failed = any_failed | f
    status = (
        F.when(F.col("is_header"), F.lit("header"))
        .when(~count_ok, F.lit(reason_count))
        .when(any_failed, F.lit("parse"))
        .otherwise(F.lit("accepted"))
    )
    return lines.select("source_file", "line_no", "line", status.alias("status"), *typed)


def classify_inspection_tsv(lines: DataFrame) -> DataFrame:
    """Judge '.tsv' export lines: header, field_count (not exactly 18), parse or accepted."""
    tsv = lines.filter(F.col("source_file").endswith(".tsv"))
    fields = F.split(F.col("line"), "\t", -1)
    return _judge_inspections(_with_header_flag(tsv), fields, F.size(fields) == len(INSPECTION_FIELDS),
                              "field_count", None, fixed_from_end=False)


def classify_ragged_csv(lines: DataFrame) -> DataFrame:
    """Judge '.csv' export lines whose cuisine may hold commas.

    The first seven and the last ten fields are fixed; the cuisine is every
    field between them joined again with ',' so its text is restored exactly.
    """
    csv = lines.filter(F.col("source_file").endswith(".csv"))
    fields = F.split(F.col("line"), ",", -1)
    n = len(INSPECTION_FIELDS)
    cuisine = F.when(F.size(fields) >= n,
                     F.array_join(F.slice(fields, 8, F.size(fields) - (n - 1)), ","))
    return _judge_inspections(_with_header_flag(csv), fields, F.size(fields) >= n, "short", cuisine,
                              fixed_from_end=True)


def accepted_inspection_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("status") == "accepted").select(*INSPECTION_LINE_COLUMNS)


def rejected_inspection_lines(judged: DataFrame) -> DataFrame:
    return judged.filter(~F.col("status").isin("accepted", "header")).select(
        "source_file", "line_no", "line", F.col("status").alias("reason")
    )


_TRIP_TIME_SQL = (
    "CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')"
    " THEN try_strptime({v}, '%Y-%m-%d %H:%M:%S')"
    " WHEN regexp_full_match({v}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')"
    " THEN try_strptime({v}, '%m/%d/%Y %H:%M:%S')"
    " WHEN regexp_full_match({v}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{1,2}}')"
    " THEN try_strptime({v}, '%m/%d/%Y %H:%M') END"
)


def _trip_lines_sql() -> str:
    cols, fails = [], []
    for i, (name, kind) in enumerate(TRIP_FIELDS):
        raw = f"f[{i + 1}]"
        if kind == "time":
            v = f"nullif(trim(regexp_replace(coalesce({raw}, ''), '[()]', '', 'g')), '')"
            cols.append(f"{_TRIP_TIME_SQL.format(v=v)} AS {name}")
            fails.append(f"({v} IS NOT NULL AND {_TRIP_TIME_SQL.format(v=v)} IS NULL)")
            continue
        v = f"nullif(trim({raw}), '')"
        if kind == "text":
            cols.append(f"{v} AS {name}")
            continue
        typ = "INTEGER" if kind == "int" else "DOUBLE"
        cols.append(f"TRY_CAST({v} AS {typ}) AS {name}")
        fails.append(f"({v} IS NOT NULL AND TRY_CAST({v} AS {typ}) IS NULL)")
    status = (
        "CASE WHEN regexp_full_match(text, '\\s*') THEN 'blank'"
        " WHEN contains(lower(text), 'vendor') THEN 'header'"
        " WHEN len(f) < 19 THEN 'short'"
        f" WHEN {' OR '.join(fails)} THEN 'parse' ELSE 'accepted' END"
    )
    return (
        "SELECT source_file, line_no, " + ", ".join(cols) + f", {status} AS status FROM ("
        "SELECT source_file, line_no, text, string_split(text, ',') AS f FROM ("
        "SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS text FROM trip_lines))"
    )


# Reference SQL (DuckDB) judging every trip line; accepted rows are the typed feed.
TRIP_LINES_JUDGED_SQL = _trip_lines_sql()

# Reference SQL (DuckDB) for the typed trip rows of the feed.
INGEST_TRIP_LINES_SQL = (
    "SELECT " + ", ".join(TRIP_LINE_COLUMNS) + f" FROM ({TRIP_LINES_JUDGED_SQL}) WHERE status = 'accepted'"
)

# Reference SQL (DuckDB) for the per-file audit of the trip feed.
TRIP_LINES_AUDIT_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE status = 'header') AS BIGINT) AS headers,
       CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE status = 'short') AS BIGINT) AS rejected_short,
       CAST(count(*) FILTER (WHERE status = 'parse') AS BIGINT) AS rejected_parse
FROM ({TRIP_LINES_JUDGED_SQL}) GROUP BY source_file ORDER BY source_file
"""


def _inspection_sql(sep: str, suffix: str, ragged: bool) -> str:
    n = len(INSPECTION_FIELDS)
    cols, fails = [], []
    for i, (name, kind) in enumerate(INSPECTION_FIELDS):
        if ragged and i >= 8:
            raw = f"f[len(f) - {n - 1 - i}]"
        elif ragged and name == "cuisine":
            raw = f"array_to_string(f[8:len(f) - {n - 8}], ',')"
        else:
            raw = f"f[{i + 1}]"
        v = f"nullif({raw}, '')"
        if kind == "text":
            cols.append(f"{v} AS {name}")
            continue
        typed = (f"CAST(try_strptime({v}, '%m/%d/%Y') AS DATE)" if kind == "date"
                 else f"TRY_CAST({v} AS INTEGER)")
        cols.append(f"{typed} AS {name}")
        fails.append(f"({v} IS NOT NULL AND {typed} IS NULL)")
    count_ok = f"len(f) >= {n}" if ragged else f"len(f) = {n}"
    status = (f"CASE WHEN line = header THEN 'header' WHEN NOT ({count_ok}) THEN 'bad_count'"
              f" WHEN {' OR '.join(fails)} THEN 'parse' ELSE 'accepted' END")
    body = ", ".join(cols)
    return (
        f"SELECT source_file, line_no, {body} FROM ("
        f"SELECT *, {status} AS status FROM ("
        f"SELECT l.source_file, l.line_no, l.line, h.header, string_split(l.line, '{sep}') AS f "
        f"FROM inspection_lines l JOIN (SELECT source_file, arg_min(line, line_no) AS header "
        f"FROM inspection_lines GROUP BY source_file) h USING (source_file) "
        f"WHERE l.source_file LIKE '%{suffix}')) WHERE status = 'accepted'"
    )


# Reference SQL (DuckDB) for typed rows of the tab-separated export.
INGEST_INSPECTION_LINES_SQL = _inspection_sql("\t", ".tsv", ragged=False)

# Reference SQL (DuckDB) for rebuilt rows of the comma-separated export.
REPAIR_RAGGED_SQL = _inspection_sql(",", ".csv", ragged=True)

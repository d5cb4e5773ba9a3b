"""Integrity jobs: the declared constraints of the book, checked over whole tables.

Parquet has no constraints, so each NOT NULL, length limit, CHECK rule, key and foreign key becomes
a set-based check returning violations as (table_name, rule, row_key). `load_book` uses them to
split a book into a clean copy and a quarantine of rejected rows.

row_key is the row's first column as a decimal integer, or "customer_id,group_id" for
memberships.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.functions.expressions import matches, one_of
from tradebook.sources.book import Book, Change, run_concurrently, table_path, write_tables
from tradebook.sources.schema import (
    BOOK_TABLES,
    CUSTOMER_TYPES,
    DOCUMENT_TYPES,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    PARENTS_FIRST,
    MONEY_RANGES,
    PACKAGINGS,
    PASSPORT_ID_FORMAT,
    PASSPORT_SERIES_FORMAT,
    PHONE_FORMAT,
    POSITIVE_LICENSE_FORMAT,
    SCHEMAS,
    UNIQUE_KEYS,
    key_columns,
    required_columns,
)

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")
REPEAT = "repeat"
PARENT_REJECTED = "parent_rejected"


def row_key(table: str) -> Column:
    cols = [F.col(c).cast(T.StringType()) for c in key_columns(table)]
    if len(cols) == 1:
        return cols[0]
    return F.concat(cols[0], F.lit(","), cols[1])


def _empty_violations(book: Book) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in VIOLATION_COLUMNS])
    return book.spark.createDataFrame([], schema)


def _union(frames: list[DataFrame], book: Book) -> DataFrame:
    if not frames:
        return _empty_violations(book)
    return reduce(DataFrame.unionByName, frames)


def _rule_scan(book: Book, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One pass over a table: each (rule name, broken-condition) pair that holds gives a row.

    The conditions are gathered into one array per row and exploded, so a table is scanned once
    however many rules it has.
    """
    flagged = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return (
        book[table]
        .select(row_key(table).alias("row_key"), F.explode(flagged).alias("rule"))
        .select(F.lit(table).alias("table_name"), "rule", "row_key")
    )


def _null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(table)]


def _limit_rules(table: str) -> list[tuple[str, Column]]:
    rules = [(f"max_length:{c}", F.char_length(F.col(c)) > F.lit(n)) for c, n in MAX_LENGTHS.get(table, {}).items()]
    rules += [
        (f"range:{c}", ~F.col(c).between(F.lit(lo).cast("decimal(10,4)"), F.lit(hi).cast("decimal(10,4)")))
        for c, (lo, hi) in MONEY_RANGES.get(table, {}).items()
    ]
    return rules


def null_violations(book: Book, tables: tuple[str, ...] = BOOK_TABLES) -> DataFrame:
    """Missing values in columns declared NOT NULL; an empty string is not NULL."""
    return _union([_rule_scan(book, t, _null_rules(t)) for t in tables], book).distinct()


def limit_violations(book: Book) -> DataFrame:
    """Strings longer than their declared maximum (in characters) and money outside its range."""
    frames = [_rule_scan(book, t, _limit_rules(t)) for t in BOOK_TABLES if _limit_rules(t)]
    return _union(frames, book).distinct()


def _check(condition: Column) -> Column:
    """A CHECK is broken only when it is FALSE; UNKNOWN passes."""
    return ~F.coalesce(condition, F.lit(True))


def check_rules() -> dict[str, list[tuple[str, Column]]]:
    """The twelve CHECK rules, per table, as (rule name, broken-condition) pairs."""
    return {
        "customers": [("check:customer_type", _check(one_of("customers_type", CUSTOMER_TYPES)))],
        "persons": [
            ("check:passport_series", _check(matches("passport_series", PASSPORT_SERIES_FORMAT))),
            ("check:passport_id", _check(matches("passport_id", PASSPORT_ID_FORMAT))),
            ("check:person_phone", _check(matches("phone_number", PHONE_FORMAT))),
        ],
        "companies": [
            ("check:company_phone", _check(matches("phone_number", PHONE_FORMAT))),
            # An unreadable licence cannot be compared with zero, which the schema treats as an error.
            ("check:license", _check(matches(F.trim(F.col("license_id")), POSITIVE_LICENSE_FORMAT))),
        ],
        "products": [
            (
                "check:certificate_stock",
                _check((F.col("certificate_number") > 0) & (F.col("storage_quantity") >= 0)),
            ),
            ("check:packaging", _check(one_of("packaging", PACKAGINGS))),
        ],
        "payment_documents": [
            ("check:document_type", _check(one_of("document_type", DOCUMENT_TYPES))),
            ("check:payment_amount", _check(F.col("payment_amount") > 0)),
        ],
        "invoices": [("check:price_number", _check(F.col("price_number") > 0))],
        "deals": [("check:quantity", _check(F.col("quantity") > 0))],
    }


def rule_violations(book: Book) -> DataFrame:
    """Rows breaking the twelve CHECK rules of the schema."""
    frames = [_rule_scan(book, table, rules) for table, rules in check_rules().items()]
    return _union(frames, book).distinct()


def key_violations(book: Book, collation: str | None = None) -> DataFrame:
    """Rows whose primary or unique key value is held by two or more rows.

    Keys are counted with a partial aggregate, and only the duplicated values are joined back, so a
    hot key value costs one aggregate row, not a group in one task. A key with a NULL part is never
    a duplicate. Values compare exactly, or under `collation` for string keys (for instance
    "UTF8_LCASE_RTRIM" to ignore case and trailing spaces).
    """
    return _union(_key_frames(book, collation), book).distinct()


def comparable(df: DataFrame, column: str, collation: str | None) -> Column:
    """A key column as compared: collated when asked and the column is a string."""
    if collation and isinstance(df.schema[column].dataType, T.StringType):
        return F.collate(F.col(column), collation)
    return F.col(column)


def _key_frames(book: Book, collation: str | None = None) -> list[DataFrame]:
    frames = []
    for table, cols, row_filter in UNIQUE_KEYS:
        df = book[table]
        if row_filter:
            df = df.where(row_filter)
        df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        keyed = df.withColumns({f"_k{i}": comparable(df, c, collation) for i, c in enumerate(cols)})
        key_names = [f"_k{i}" for i in range(len(cols))]
        dup_values = keyed.groupBy(*key_names).count().where(F.col("count") > 1).drop("count")
        offending = keyed.join(dup_values, key_names, "left_semi")
        frames.append(
            offending.select(
                F.lit(table).alias("table_name"),
                F.lit("unique:" + ",".join(cols)).alias("rule"),
                row_key(table).alias("row_key"),
            )
        )
    return frames


def orphans(book: Book) -> DataFrame:
    """Rows whose non-NULL reference names no parent row, under the eleven foreign keys."""
    return _union(_orphan_frames(book), book).distinct()


def _orphan_frames(book: Book) -> list[DataFrame]:
    frames = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = book[parent].select(F.col(parent_column).alias("_ref")).where(F.col("_ref").isNotNull())
        rows = book[child].where(F.col(column).isNotNull())
        missing = rows.join(parents, rows[column] == parents["_ref"], "left_anti")
        frames.append(
            missing.select(
                F.lit(child).alias("table_name"),
                F.lit(f"foreign_key:{column}").alias("rule"),
                row_key(child).alias("row_key"),
            )
        )
    return frames


def integrity_violations(book: Book) -> DataFrame:
    """Every violation of the book, one row per broken rule and offending row key.

    All row-level rules of a table (NOT NULL, limits, CHECKs) are evaluated in one scan, and the
    union of every check is de-duplicated once at the end.
    """
    checks = check_rules()
    row_level = [
        _rule_scan(book, t, _null_rules(t) + _limit_rules(t) + checks.get(t, [])) for t in BOOK_TABLES
    ]
    return _union(row_level + _key_frames(book) + _orphan_frames(book), book).distinct()


def load_book(book: Book, out: str) -> DataFrame:
    """Validate a book and write it as `out/clean` and `out/quarantine`; return per-table counts.

    Exact copies of a row are kept once; the other copies are rejected as repeats. A row is
    rejected when the audit of the de-duplicated book reports its table and row key, or when every
    parent row its foreign key names was rejected; parents are settled before their children.
    The quarantine holds every rejected row, each copy by itself, with the rules that it broke, or
    with `parent_rejected` if it broke none of its own. The input folder is only read.
    """
    spark = book.spark
    columns = {t: [f.name for f in SCHEMAS[t].fields] for t in BOOK_TABLES}
    # One row per distinct content, with its number of stored copies, written once and read back
    # so that the audit and the settling below do not repeat the aggregation.
    distinct_paths = write_tables(
        {t: book[t].groupBy(*columns[t]).agg(F.count(F.lit(1)).alias("_copies")) for t in BOOK_TABLES},
        f"{out}/_distinct",
    )
    grouped = {t: spark.read.parquet(path) for t, path in distinct_paths.items()}
    distinct_book = Book(spark, None, {t: grouped[t].drop("_copies") for t in BOOK_TABLES})
    rules_by_key = (
        integrity_violations(distinct_book).groupBy("table_name", "row_key").agg(F.collect_set("rule").alias("_rules"))
    )
    rules_path = table_path(out, "_rules")
    rules_by_key.write.mode("errorifexists").parquet(rules_path)
    rules_by_key = spark.read.parquet(rules_path)

    settled: dict[str, DataFrame] = {}
    summaries: dict[str, DataFrame] = {}

    def settle(table: str) -> None:
        rows = grouped[table].withColumn("_key", row_key(table))
        own = rules_by_key.where(F.col("table_name") == table).select(F.col("row_key").alias("_key"), "_rules")
        rows = rows.join(own, rows["_key"].eqNullSafe(own["_key"]), "left").drop(own["_key"])
        parent_rejected = F.lit(False)
        for child, column, parent, parent_column in FOREIGN_KEYS:
            if child != table:
                continue
            status = settled[parent].select(F.col(parent_column).alias("_ref"), "_rejected").where(
                F.col("_ref").isNotNull()
            )
            # A reference is lost only if no kept parent row holds the value.
            lost = status.groupBy("_ref").agg(F.bool_and("_rejected").alias("_lost")).where("_lost")
            flag = f"_lost_{column}"
            rows = rows.join(
                lost.select(F.col("_ref"), F.lit(True).alias(flag)), rows[column] == F.col("_ref"), "left"
            ).drop("_ref")
            parent_rejected = parent_rejected | F.coalesce(F.col(flag), F.lit(False))
        rows = rows.withColumn("_parent_rejected", parent_rejected).withColumn(
            "_rejected", F.col("_rules").isNotNull() | F.col("_parent_rejected")
        )
        status_path = table_path(out, f"_status/{table}")
        rows.select(*columns[table], "_copies", "_rules", "_parent_rejected", "_rejected").write.mode(
            "errorifexists"
        ).parquet(status_path)
        s = spark.read.parquet(status_path)
        settled[table] = s
        no_rules = F.array().cast("array<string>")
        quarantine_rules = F.array_distinct(
            F.concat(
                F.coalesce(F.col("_rules"), no_rules),
                F.when(F.col("_parent_rejected") & F.col("_rules").isNull(), F.array(F.lit(PARENT_REJECTED))).otherwise(no_rules),
                F.when(~F.col("_rejected") | (F.col("_copies") > 1), F.array(F.lit(REPEAT))).otherwise(no_rules),
            )
        )
        rejected_copies = F.when(F.col("_rejected"), F.col("_copies")).otherwise(F.col("_copies") - 1)
        kept = s.where(~F.col("_rejected")).select(*columns[table])
        rejected = s.where(rejected_copies > 0).select(
            *columns[table], quarantine_rules.alias("rules"), F.explode(F.array_repeat(F.lit(1), rejected_copies.cast("int"))).alias("_copy")
        ).drop("_copy")
        run_concurrently(
            [
                lambda: write_tables({table: kept}, f"{out}/clean"),
                lambda: write_tables({table: rejected}, f"{out}/quarantine"),
            ]
        )
        summaries[table] = s.agg(
            F.sum("_copies").alias("rows_read"),
            F.count(F.when(~F.col("_rejected"), F.lit(1))).alias("rows_kept"),
        ).select(
            F.lit(table).alias("table_name"),
            F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.col("rows_kept").cast("bigint"),
        )

    # Tables whose parents are all settled are independent of each other and settle together.
    remaining = list(PARENTS_FIRST)
    while remaining:
        ready = [t for t in remaining if all(fk[2] in settled for fk in FOREIGN_KEYS if fk[0] == t)]
        run_concurrently([lambda t=t: settle(t) for t in ready])
        remaining = [t for t in remaining if t not in ready]
    summaries_in_order = [summaries[t] for t in PARENTS_FIRST]
    summary = reduce(DataFrame.unionByName, summaries_in_order).withColumn(
        "rows_rejected", F.col("rows_read") - F.col("rows_kept")
    )
    summary_path = table_path(out, "_summary")
    summary.write.mode("errorifexists").parquet(summary_path)
    return spark.read.parquet(summary_path)


def append_checked(
    book: Book,
    table: str,
    rows: DataFrame,
    keys: list[tuple[str, ...]] | None = None,
) -> Change:
    """Append `rows` to `table` all or nothing.

    A new row is bad when it breaks a NOT NULL, length or CHECK rule of the table, or when one of
    the table's unique keys (or only `keys`, if given) is held by another row, stored or new;
    filtered keys (current passports) compare only rows that pass the filter. Keys are counted with
    a partial aggregate over stored and new rows together. The outcome is one row: batch_rows,
    bad_rows, accepted and rows_after; the new book holds the appended table, to be written only
    when accepted.
    """
    columns = [f.name for f in SCHEMAS[table].fields]
    rows = rows.select(*columns)
    stored = book[table]
    row_rules = _null_rules(table) + _limit_rules(table) + check_rules().get(table, [])
    bad = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for _, c in row_rules], F.lit(False))
    checked = rows.withColumn("_bad", bad)
    chosen = [(cols, f) for t, cols, f in UNIQUE_KEYS if t == table and (keys is None or cols in keys)]
    for i, (cols, row_filter) in enumerate(chosen):
        def keyed(df: DataFrame) -> DataFrame:
            df = df.where(row_filter) if row_filter else df
            return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).select(*cols)

        holders = keyed(stored).unionByName(keyed(rows)).groupBy(*cols).agg(F.count(F.lit(1)).alias(f"_holders{i}"))
        applies = F.expr(row_filter) if row_filter else F.lit(True)
        checked = checked.join(holders, list(cols), "left").withColumn(
            "_bad", F.col("_bad") | (applies & F.coalesce(F.col(f"_holders{i}") > 1, F.lit(False)))
        ).drop(f"_holders{i}")
    stats = checked.agg(
        F.count(F.lit(1)).alias("batch_rows"), F.count(F.when(F.col("_bad"), F.lit(1))).alias("bad_rows")
    )
    stored_rows = stored.select(F.count(F.lit(1))).scalar()
    outcome = stats.select(
        "batch_rows",
        "bad_rows",
        (F.col("bad_rows") == 0).alias("accepted"),
        (stored_rows + F.when(F.col("bad_rows") == 0, F.col("batch_rows")).otherwise(0)).alias("rows_after"),
    )
    return Change(book.replace(**{table: stored.unionByName(rows)}), outcome, (table,))

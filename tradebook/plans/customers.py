"""Customer registration: screening requests, registering persons as versioned rows, registering
companies in place, enrolling new buyers in a pricing group, and appending batches all or nothing.

A batch of registration requests stands for a sequence of calls; `request_seq` gives their order
and exact re-deliveries of a request count once. Every step is set-based over the whole batch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import as_timestamp, license_number, matches, ts_literal
from tradebook.operators.ranking import assign_ids_above, consecutive_rank
from tradebook.plans.integrity import append_checked, comparable
from tradebook.session import work_dir
from tradebook.sources.book import Book, Change
from tradebook.sources.schema import (
    COMPANY,
    COMPANY_FIELDS,
    DEFAULT_PATRONYMIC,
    MAX_LENGTHS,
    PASSPORT_ID_FORMAT,
    PASSPORT_SERIES_FORMAT,
    PERSON,
    PERSON_FIELDS,
    PHONE_FORMAT,
    SCHEMAS,
)

PERSON_COLUMNS = [f.name for f in PERSON_FIELDS.fields]
COMPANY_COLUMNS = [f.name for f in COMPANY_FIELDS.fields]
RETAIL_GROUP = 1


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_seq; rows equal in request_seq are re-deliveries of the same call."""
    return requests.dropDuplicates(["request_seq"])


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def screen(requests: DataFrame) -> DataFrame:
    """Accept or reject each request with the first failing reason, in this order:
    missing_field, not_positive, bad_format, too_long. Values are taken exactly as given."""
    is_person = F.col("kind") == PERSON
    is_company = F.col("kind") == COMPANY
    p = {c: F.col(f"person.{c}") for c in PERSON_COLUMNS}
    c = {k: F.col(f"company.{k}") for k in COMPANY_COLUMNS}
    missing = F.when(is_person, _any([v.isNull() for v in p.values()])).when(
        is_company, _any([v.isNull() for v in c.values()])
    ).otherwise(True)
    zero_digits = r"0+"
    not_positive = F.when(
        is_person,
        _any([matches(F.replace(p["passport_series"], F.lit(" "), F.lit("")), zero_digits), matches(p["passport_id"], zero_digits)]),
    ).otherwise(_any([license_number(c["license_id"]) <= 0]))
    bad_format = F.when(
        is_person,
        _any(
            [
                ~matches(p["passport_series"], PASSPORT_SERIES_FORMAT),
                ~matches(p["passport_id"], PASSPORT_ID_FORMAT),
                ~matches(p["phone_number"], PHONE_FORMAT),
            ]
        ),
    ).otherwise(_any([~matches(c["phone_number"], PHONE_FORMAT), license_number(c["license_id"]).isNull()]))
    too_long = F.when(
        is_person, _any([F.char_length(p[k]) > n for k, n in MAX_LENGTHS["persons"].items()])
    ).otherwise(_any([F.char_length(c[k]) > n for k, n in MAX_LENGTHS["companies"].items()]))
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(not_positive, F.lit("not_positive"))
        .when(bad_format, F.lit("bad_format"))
        .when(too_long, F.lit("too_long"))
    )
    return distinct_requests(requests).select(
        "request_seq", "kind", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def accepted_requests(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """The distinct requests that pass screening, optionally of one kind."""
    outcome = screen(requests).where("accepted").select("request_seq")
    chosen = distinct_requests(requests).join(outcome, "request_seq", "left_semi")
    return chosen if kind is None else chosen.where(F.col("kind") == kind)


def _accepted_of_kind(requests: DataFrame, kind: str, accepted: DataFrame | None) -> DataFrame:
    """Accepted requests of one kind, from an already screened batch when one is given."""
    if accepted is None:
        return accepted_requests(requests, kind)
    return accepted.where(F.col("kind") == kind)


def new_customer_ids(book: Book, requests: DataFrame) -> DataFrame:
    """Consecutive customer ids above the current maximum for the accepted requests, in request order."""
    rows = accepted_requests(requests).select("request_seq")
    return assign_ids_above(rows, [F.col("request_seq")], book["customers"], name="new_id").select(
        "request_seq", "new_id"
    )


def person_rows(requests: DataFrame) -> DataFrame:
    """Person requests as persons rows (without id), with the declared default patronymic where the
    caller left it out. No screening is done."""
    person = distinct_requests(requests).where(F.col("kind") == PERSON)
    cols = [F.col(f"person.{c}").alias(c) for c in PERSON_COLUMNS]
    cols[PERSON_COLUMNS.index("patronymic")] = F.coalesce(
        F.col("person.patronymic"), F.lit(DEFAULT_PATRONYMIC)
    ).alias("patronymic")
    return person.select("request_seq", *cols, F.lit(None).cast("timestamp_ntz").alias("edited"))


def register_persons(
    book: Book,
    requests: DataFrame,
    as_of: dt.datetime,
    first_id_after: Column | None = None,
    overwrite_closed: bool = False,
    accepted: DataFrame | None = None,
) -> Change:
    """Versioned upsert by exact passport: every accepted person request becomes a new customer
    and a current persons row; an older current row of the same passport, already stored or from
    an earlier request of the batch, is closed with edited = as_of and keeps its details.

    With `overwrite_closed`, a closed row instead takes the details of the request that closed it
    (the first request of its passport for a stored row, the next one for a row of the batch),
    as the firm's original procedure did.

    Closing uses the largest request_seq per passport (a partial aggregate), not a window, so a
    passport requested many times costs one aggregate row.
    """
    as_of = as_timestamp(as_of)
    chosen = _accepted_of_kind(requests, PERSON, accepted)
    rows = person_rows(chosen)
    ranked = _with_ids(rows, book, first_id_after)
    latest = rows.groupBy("passport_series", "passport_id").agg(F.max("request_seq").alias("_latest"))
    new_rows = ranked.join(latest, ["passport_series", "passport_id"]).withColumn(
        "edited", F.when(F.col("request_seq") < F.col("_latest"), ts_literal(as_of)).cast("timestamp_ntz")
    ).drop("_latest")
    persons = book["persons"]
    requested = latest.select("passport_series", "passport_id", F.lit(True).alias("_requested"))
    old = persons.join(requested, ["passport_series", "passport_id"], "left")
    closing = F.col("edited").isNull() & F.coalesce(F.col("_requested"), F.lit(False))
    old = old.withColumn("_closed", closing).withColumn(
        "edited", F.when(F.col("_closed"), ts_literal(as_of)).otherwise(F.col("edited"))
    )
    if overwrite_closed:
        new_rows, old = _overwrite_closed(rows, new_rows, old)
    person_columns = [f.name for f in SCHEMAS["persons"].fields]
    new_persons = new_rows.select(*person_columns)
    all_persons = old.select(*person_columns).unionByName(new_persons)
    new_customers = new_rows.select("id", F.lit(PERSON).alias("customers_type"))
    customers = book["customers"].unionByName(new_customers)
    outcome_cols = ["id", "request_seq", "passport_series", "passport_id", "last_name", "first_name", "edited"]
    outcome = (
        old.where("_closed")
        .withColumn("request_seq", F.lit(None).cast("bigint"))
        .select(*outcome_cols)
        .unionByName(new_rows.select(*outcome_cols))
    )
    return Change(book.replace(persons=all_persons, customers=customers), outcome, ("customers", "persons"))


PASSPORT = ["passport_series", "passport_id"]
DETAILS = ["last_name", "first_name", "patronymic", "date_of_birth", "home_address", "phone_number"]


def _overwrite_closed(rows: DataFrame, new_rows: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each closed row the details of the request that closed it.

    A batch row's closer is the next request of its passport: requests get consecutive positions
    in (passport, request_seq) order, and position + 1 is joined on equality, so no passport is
    gathered in one task and no pairs are formed.
    """
    ordered = consecutive_rank(rows, [F.col(c) for c in [*PASSPORT, "request_seq"]], "_pos")
    following = ordered.select(
        (F.col("_pos") - 1).alias("_pos"), *PASSPORT, *[F.col(c).alias(f"_next_{c}") for c in DETAILS]
    )
    positions = ordered.select("request_seq", "_pos")
    closed_new = new_rows.join(positions, "request_seq").join(following, ["_pos", *PASSPORT], "left")
    replaced = F.col("edited").isNotNull()
    new_rows = closed_new.withColumns(
        {c: F.when(replaced, F.col(f"_next_{c}")).otherwise(F.col(c)) for c in DETAILS}
    ).drop("_pos", *[f"_next_{c}" for c in DETAILS])
    first = rows.groupBy(*PASSPORT).agg(F.min(F.struct("request_seq", *DETAILS)).alias("_first"))
    old = old.join(first, PASSPORT, "left").withColumns(
        {c: F.when(F.col("_closed"), F.col(f"_first.{c}")).otherwise(F.col(c)) for c in DETAILS}
    ).drop("_first")
    return new_rows, old


def _with_ids(rows: DataFrame, book: Book, first_id_after: Column | None) -> DataFrame:
    if first_id_after is None:
        return assign_ids_above(rows, [F.col("request_seq")], book["customers"])
    return consecutive_rank(rows, [F.col("request_seq")], "_rank").withColumn(
        "id", first_id_after + F.col("_rank")
    ).drop("_rank")


def register_companies(
    book: Book,
    requests: DataFrame,
    as_of: dt.datetime,
    first_id_after: Column | None = None,
    collation: str | None = None,
    accepted: DataFrame | None = None,
) -> Change:
    """In-place upsert by (company_name, license_id): per key the latest request wins; a stored
    company with the key takes the winner's address, phone, bank details and category and is
    stamped edited = as_of, keeping its id, name and licence; a new key becomes a new customer and
    company with the winner's details.

    Keys compare exactly, or under `collation` (for instance "UTF8_LCASE_RTRIM", so that case and
    trailing spaces do not make a new company). New ids follow the first request of each new key.
    The winner is a max over (request_seq, fields), a partial aggregate, so a key requested many
    times stays one aggregate row.
    """
    as_of = as_timestamp(as_of)
    chosen = _accepted_of_kind(requests, COMPANY, accepted).select(
        "request_seq", *[F.col(f"company.{c}").alias(c) for c in COMPANY_COLUMNS]
    )
    key = ["company_name", "license_id"]
    keys = ["_k0", "_k1"]
    chosen = chosen.withColumns({k: comparable(chosen, c, collation) for k, c in zip(keys, key, strict=True)})
    updatable = ["company_address", "phone_number", "bank_details", "category"]
    carried = [*key, *updatable]
    winners = chosen.groupBy(*keys).agg(
        F.max(F.struct("request_seq", *carried)).alias("_w"), F.min("request_seq").alias("_first_seq")
    ).select(*keys, "_first_seq", *[F.col(f"_w.{c}").alias(c) for c in ["request_seq", *carried]])
    companies = book["companies"]
    companies_keyed = companies.withColumns(
        {k: comparable(companies, c, collation) for k, c in zip(keys, key, strict=True)}
    )
    stored_keys = companies_keyed.select(*keys).distinct().withColumn("_stored", F.lit(True))
    winners = winners.join(stored_keys, keys, "left")
    renamed = winners.where(F.col("_stored")).select(
        *keys, "request_seq", *[F.col(c).alias(f"_new_{c}") for c in updatable]
    )
    touched = companies_keyed.join(renamed, keys, "left")
    hit = F.col("request_seq").isNotNull()
    updated = touched.withColumns(
        {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in updatable}
    ).withColumn("edited", F.when(hit, ts_literal(as_of)).otherwise(F.col("edited")))
    company_columns = [f.name for f in SCHEMAS["companies"].fields]
    fresh = winners.where(F.col("_stored").isNull())
    fresh = _with_ids(
        fresh.withColumnRenamed("request_seq", "_winner_seq").withColumnRenamed("_first_seq", "request_seq"),
        book,
        first_id_after,
    )
    fresh = fresh.withColumnRenamed("request_seq", "_first_seq").withColumnRenamed("_winner_seq", "request_seq")
    fresh = fresh.withColumn("edited", F.lit(None).cast("timestamp_ntz"))
    all_companies = updated.select(*company_columns).unionByName(fresh.select(*company_columns))
    customers = book["customers"].unionByName(fresh.select("id", F.lit(COMPANY).alias("customers_type")))
    outcome_cols = [
        "id",
        "company_name",
        "license_id",
        *[c for c in company_columns if c not in ("id", "company_name", "license_id")],
        "is_new",
        "request_seq",
    ]
    outcome = (
        updated.where(hit)
        .withColumn("is_new", F.lit(False))
        .select(*outcome_cols)
        .unionByName(fresh.withColumn("is_new", F.lit(True)).select(*outcome_cols))
    )
    return Change(
        book.replace(companies=all_companies, customers=customers), outcome, ("customers", "companies")
    )


def current_persons(persons: DataFrame) -> DataFrame:
    """Per passport: the current row (edited NULL and largest id, else latest edited then largest
    id), how many rows are current, all versions and the first id. A max over a struct does it in
    one partial aggregate."""
    rows = persons.where(F.col("passport_series").isNotNull() & F.col("passport_id").isNotNull())
    return rows.groupBy("passport_series", "passport_id").agg(
        F.max(F.struct(F.col("edited").isNull().alias("c"), F.col("edited").alias("e"), F.col("id").alias("i")))
        .getField("i")
        .alias("id"),
        F.count(F.when(F.col("edited").isNull(), F.lit(1))).alias("current_count"),
        F.count(F.lit(1)).alias("versions"),
        F.min("id").alias("first_id"),
    )


def enrol(book: Book, group_id: int = RETAIL_GROUP) -> Change:
    """Put every customer that belongs to no group into `group_id`; rerunning adds nothing."""
    memberships = book["customers_in_customers_group"]
    loose = (
        book["customers"]
        .select(F.col("id").alias("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .join(memberships.select("customer_id"), "customer_id", "left_anti")
        .distinct()
        .select("customer_id", F.lit(group_id).cast("bigint").alias("group_id"))
    )
    return Change(
        book.replace(customers_in_customers_group=memberships.unionByName(loose)),
        loose,
        ("customers_in_customers_group",),
    )


def append_persons(book: Book, requests: DataFrame) -> Change:
    """Append person requests as one batch of persons rows, all or nothing.

    The batch rows get new customer ids in request order. A row is bad when it breaks a persons
    rule or its exact passport is held by another current row, stored or in the batch. The batch
    goes in only when no row is bad.
    """
    batch = assign_ids_above(person_rows(requests), [F.col("request_seq")], book["customers"])
    return append_checked(book, "persons", batch, keys=[("passport_series", "passport_id")])


def register_customers(book: Book, requests: DataFrame, as_of: dt.datetime, group_id: int = RETAIL_GROUP) -> Change:
    """One registration batch end to end: screen every request, register persons, then companies
    (new person ids come first, then new company ids), and enrol every new customer in `group_id`.

    The outcome gives each distinct request its result: 'rejected' with the reason, 'new' for a
    person, and for a company 'updated' (its key was stored; the smallest id holding it), 'new'
    (the first request of a new key) or 'merged' (a later request of that key).
    """
    work_dir(book.spark)
    # Screen the batch once; every later step reads the checkpointed result.
    screened = screen(requests).checkpoint(eager=True)
    accepted = (
        distinct_requests(requests)
        .join(screened.where("accepted").select("request_seq"), "request_seq", "left_semi")
        .checkpoint(eager=True)
    )
    persons_change = register_persons(book, requests, as_of, accepted=accepted)
    accepted_persons = accepted.where(F.col("kind") == PERSON).select(F.count(F.lit(1))).scalar()
    base = book["customers"].select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    companies_change = register_companies(
        book, requests, as_of, first_id_after=base + accepted_persons, accepted=accepted
    )
    new_persons = persons_change.outcome.where(F.col("request_seq").isNotNull())
    new_companies = companies_change.outcome.where("is_new")
    created = new_persons.select("id").unionByName(new_companies.select("id"))
    memberships = book["customers_in_customers_group"].unionByName(
        created.select(F.col("id").alias("customer_id"), F.lit(group_id).cast("bigint").alias("group_id"))
    )
    customers = book["customers"].unionByName(
        new_persons.select("id", F.lit(PERSON).alias("customers_type"))
    ).unionByName(new_companies.select("id", F.lit(COMPANY).alias("customers_type")))

    person_ids = new_persons.select("request_seq", F.col("id").alias("_person_id"))
    company_keys = accepted.where(F.col("kind") == COMPANY).select(
        "request_seq", F.col("company.company_name").alias("company_name"), F.col("company.license_id").alias("license_id")
    )
    key = ["company_name", "license_id"]
    stored_ids = book["companies"].groupBy(*key).agg(F.min("id").alias("_stored_id"))
    new_keys = new_companies.select(*key, F.col("id").alias("_new_id"))
    first_seq = company_keys.groupBy(*key).agg(F.min("request_seq").alias("_first_seq"))
    company_ids = (
        company_keys.join(stored_ids, key, "left")
        .join(new_keys, key, "left")
        .join(first_seq, key, "left")
        .select(
            "request_seq",
            F.coalesce(F.col("_stored_id"), F.col("_new_id")).alias("_company_id"),
            F.when(F.col("_stored_id").isNotNull(), F.lit("updated"))
            .when(F.col("request_seq") == F.col("_first_seq"), F.lit("new"))
            .otherwise(F.lit("merged"))
            .alias("_company_outcome"),
        )
    )
    outcome = (
        screened.join(person_ids, "request_seq", "left")
        .join(company_ids, "request_seq", "left")
        .select(
            "request_seq",
            "kind",
            F.when(~F.col("accepted"), F.lit("rejected"))
            .when(F.col("_person_id").isNotNull(), F.lit("new"))
            .otherwise(F.col("_company_outcome"))
            .alias("outcome"),
            "reason",
            F.when(F.col("accepted"), F.coalesce(F.col("_person_id"), F.col("_company_id"))).alias("customer_id"),
        )
    )
    changed = book.replace(
        customers=customers,
        persons=persons_change.book["persons"],
        companies=companies_change.book["companies"],
        customers_in_customers_group=memberships,
    )
    return Change(changed, outcome, ("customers", "persons", "companies", "customers_in_customers_group"))

"""Loan funnel operators: conform customer-level lines, gate them, merge and roll up.

The status gate is sequential in the files: each file's lines are gated against the
history that earlier files built. Loaded one file at a time that is one job per
file. Here the gate is computed for all pending files in one pass, from a closed
form of its rule:

* while a loan's latest stored status is NULL (or it has no row) every line passes,
  and for each business date only the first file holding the loan inserts, because
  the merge keeps the first stored ``(loan_id, file_date)``;
* the first inserting file whose last line (greatest ``row_no``) carries a status
  sets the loan's state ``S1``;
* if ``S1`` is ``BOOKED``, the first later-dated file with an ``APPROVED`` line
  inserts its ``APPROVED`` lines, and the loan is frozen after that; any other
  ``S1`` freezes the loan at once.

All of it is aggregates and windows over one row per (loan, file), which is small
and bounded by the number of files even for a loan key that holds many lines, so
skewed keys never concentrate raw lines in one task. The form needs every pending
file to be dated after all stored rows, which the checkpoint rule guarantees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.flags import flag_to_date
from ledgerflow.functions.headers import normalize_header
from ledgerflow.functions.text import loan_key, strip_unicode

# The ten funnel steps, in funnel order.
STEPS = [
    "get_otp", "login_otp_sent", "login_otp_validated", "loan_account_details_filled",
    "kfs_agree_cta_clicked", "loan_summary_page_view", "loan_summary_page_proceedcta",
    "consent_otp_sent", "consent_otp_validated", "bookings",
]

# Sheet names (stripped, lower case) and the load each one feeds.
CUSTOMER_LEVEL = "customer level"
FUNNEL = "funnel"
ROUTES = [CUSTOMER_LEVEL, FUNNEL]

# The one status change the gate lets through after a status is stored.
BOOKED = "BOOKED"
APPROVED = "APPROVED"

HISTORY_COLUMNS = [
    "loan_id", "file_date", "file_id", "row_no", "source", "customer_id", *STEPS,
    "booked_amount", "booked_status", "booking_timestamp", "remarks",
]
SOURCE_HISTORY_COLUMNS = [
    "file_id", "row_no", "source", "file_date", *STEPS, "conversion_pct",
]
ROLLUP_COLUMNS = [
    "loan_id", "file_date", *STEPS, "booked_amount", "booked_status", "booking_timestamp",
]


def sheet_route(sheet_name: Column | str) -> Column:
    """'customer level', 'funnel' or NULL (ignored) from a sheet's name."""
    s = F.col(sheet_name) if isinstance(sheet_name, str) else sheet_name
    key = F.lower(strip_unicode(s))
    return F.when(key.isin(ROUTES), key)


def header_collisions(headers: DataFrame) -> DataFrame:
    """Per sheet, column names that more than one header maps to."""
    named = headers.withColumn("column_name", normalize_header("header"))
    return (
        named.groupBy("file_id", "sheet_name", "column_name")
        .agg(F.count(F.lit(1)).alias("headers"), F.min("col_pos").cast("int").alias("first_col_pos"))
        .filter(F.col("headers") > 1)
    )


def colliding_files(headers: DataFrame, files: DataFrame) -> DataFrame:
    """Ids of ``files`` with a sheet on which two headers bind to one column.

    Blank header cells bind to no column, so two of them are no collision.
    """
    own = headers.join(files.select("file_id"), "file_id", "left_semi")
    return header_collisions(own).filter("column_name != ''").select("file_id").distinct()


def conform_loan_rows(loan_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Customer-level lines of ``files`` with loan key, file date and step dates.

    ``files`` holds ``file_id, file_date, load_key``; lines of other files are dropped.
    ``source`` and ``customer_id`` stay raw. Each step becomes the file's date when
    its flag means reached, else NULL.
    """
    routed = loan_rows.filter(sheet_route("sheet_name") == CUSTOMER_LEVEL)
    joined = routed.join(files.select("file_id", "file_date", "load_key"), "file_id")
    return joined.select(
        loan_key("source", "customer_id").alias("loan_id"),
        "file_date",
        "file_id",
        "row_no",
        "source",
        "customer_id",
        *[flag_to_date(s, F.col("file_date")).alias(s) for s in STEPS],
        "booked_amount",
        "booked_status",
        "booking_timestamp",
        "remarks",
        "load_key",
    )


def latest_state(lines: DataFrame) -> DataFrame:
    """Per loan, its latest line as ``latest = struct(load_key, row_no, s, booked_status)``.

    ``s`` is the upper-cased status (NULL if NULL). A plain max aggregate, so it is
    skew-safe, and states of two sets of lines merge with ``merge_states``.
    """
    return lines.groupBy("loan_id").agg(F.max(F.struct(
        "load_key", "row_no", F.upper("booked_status").alias("s"), "booked_status")).alias("latest"))


def _merge_by_loan(stored: DataFrame, new: DataFrame, pick: dict[str, Callable[..., Column]]) -> DataFrame:
    """Join two tables of one row per loan and ``pick`` each column's value from both.

    A join and not an aggregate over both: it leaves stored rows that are bucketed by
    loan where they lie, and shuffles only the new ones.
    """
    old = stored.select("loan_id", *[F.col(name).alias(f"_{name}") for name in pick])
    return old.join(new, "loan_id", "full").select(
        "loan_id", *[choose(f"_{name}", name).alias(name) for name, choose in pick.items()])


def merge_states(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Latest line per loan of two states (the greater of the ``latest`` structs)."""
    return _merge_by_loan(stored, new, {"latest": F.greatest})


def merge_rollups(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The rollup of two sets of lines from the rollup of each."""
    return _merge_by_loan(stored, new, {
        name: F.least if name in STEPS else F.greatest for name in ROLLUP_COLUMNS if name != "loan_id"})


def prior_from_state(state: DataFrame) -> DataFrame:
    """The gate's view of a state: ``loan_id, prior_key, prior_date, prior_status``."""
    return state.select(
        "loan_id",
        F.col("latest.load_key").alias("prior_key"),
        F.col("latest.load_key.file_date").alias("prior_date"),
        F.col("latest.s").alias("prior_status"),
    )


def latest_stored(history: DataFrame) -> DataFrame:
    """Each loan's latest stored line: greatest file_date, later-loaded file, greater row_no.

    ``history`` must carry ``load_key``. Returns ``loan_id, prior_key, prior_date,
    prior_status`` (upper-cased, NULL if NULL).
    """
    return prior_from_state(latest_state(history))


def gate(rows: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Decide, for every conformed line, whether the funnel load stores it.

    ``rows`` are conformed lines of the pending files, with ``load_key``. ``prior``
    is the latest stored line per loan (from ``latest_stored``), dated before every
    pending file. Adds ``stored`` (bool), ``reason`` ('frozen' when the gate drops
    the line, 'duplicate_key' when the merge does) and ``latest_status``, the stored
    status that decided the gate.
    """
    status = F.upper(F.col("booked_status"))
    per_file = rows.groupBy("loan_id", "load_key").agg(
        F.max(F.struct("row_no", status.alias("s")))["s"].alias("last_status"),
        F.coalesce(F.max(status == APPROVED), F.lit(False)).alias("has_approved"),
    ).withColumn("is_prior", F.lit(False))
    if prior is not None:
        per_file = per_file.unionByName(prior.select(
            "loan_id",
            F.col("prior_key").alias("load_key"),
            F.col("prior_status").alias("last_status"),
            F.lit(False).alias("has_approved"),
            F.lit(True).alias("is_prior"),
        ))
    per_file = per_file.withColumn("_date", F.col("load_key.file_date")).repartition("loan_id")

    by_day = Window.partitionBy("loan_id", "_date")
    by_loan = Window.partitionBy("loan_id")
    key = F.col("load_key")
    f = per_file.withColumn("date_first", key == F.min("load_key").over(by_day))
    first_status = F.when(
        F.col("date_first") & F.col("last_status").isNotNull(),
        F.struct(key.alias("k"), F.col("last_status").alias("s")),
    )
    f = f.withColumn("e1", F.min(first_status).over(by_loan))
    approval = F.when(
        (F.col("e1.s") == BOOKED) & (F.col("_date") > F.col("e1.k.file_date")) & F.col("has_approved"),
        key,
    )
    f = f.withColumn("e2", F.min(approval).over(by_loan))

    e1k, e1s, e2 = F.col("e1.k"), F.col("e1.s"), F.col("e2")
    open_phase = e1k.isNull() | (key < e1k)
    mode = (
        F.when(open_phase & F.col("date_first"), "all")
        .when(open_phase, "duplicate_open")
        .when(key == e1k, "all")
        .when(e1s != BOOKED, "frozen")
        .when(e2.isNotNull() & (key == e2), "approved")
        .when(e2.isNull() | (key < e2), "booked")
        .otherwise("frozen")
    )
    frozen_status = F.when(e1s != BOOKED, e1s).otherwise(F.lit(APPROVED))
    decisions = f.filter(~F.col("is_prior")).select(
        "loan_id", "load_key.file_id", "load_key", mode.alias("_mode"), frozen_status.alias("_frozen_status")
    )

    # A file has one load key, so its id joins as well and the lines travel without the key.
    d = rows.drop("load_key").join(decisions, ["loan_id", "file_id"])
    approved_line = F.coalesce(status == APPROVED, F.lit(False))
    m = F.col("_mode")
    stored = (m == "all") | ((m == "approved") & approved_line)
    reason = (
        F.when(stored, F.lit(None).cast("string"))
        .when(m == "duplicate_open", "duplicate_key")
        .when((m == "booked") & approved_line, "duplicate_key")
        .otherwise("frozen")
    )
    latest = (
        F.when(stored | (m == "duplicate_open"), F.lit(None).cast("string"))
        .when(m.isin("approved", "booked"), F.lit(BOOKED))
        .otherwise(F.col("_frozen_status"))
    )
    return d.select(
        "*", stored.alias("stored"), reason.alias("reason"), latest.alias("latest_status")
    ).drop("_mode", "_frozen_status")


def merge_update(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str],
                 where=None) -> DataFrame:
    """Update-only merge: target rows matching ``source`` on ``keys`` take its ``columns``.

    Other target rows stay as they are and unmatched source rows are dropped. A
    match marker, not ``coalesce``, decides, so a NULL in the source does update.
    ``where`` (a Column over the target) limits which target rows may match. More
    than one source row per key is refused, as SQL MERGE refuses it.
    """
    repeated = source.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"merge source has more than one row for key {tuple(repeated[0])[:-1]}")
    s = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                      *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_s_hit"))
    cond = None
    for k in keys:
        c = target[k] == s[f"_s_{k}"]
        cond = c if cond is None else cond & c
    if where is not None:
        cond = cond & where
    joined = target.join(s, cond, "left")
    hit = F.col("_s_hit").isNotNull()
    return joined.select(*[
        F.when(hit, F.col(f"_s_{c}")).otherwise(target[c]).alias(c) if c in columns else target[c]
        for c in target.columns
    ])


def merge_insert(candidates: DataFrame, stored_keys: DataFrame | None, keys: list[str]) -> DataFrame:
    """Insert-only merge: keep candidates whose key is not stored yet.

    Candidates are not deduplicated, so equal new keys are all inserted.
    """
    if stored_keys is None:
        return candidates
    return candidates.join(stored_keys.select(*keys).distinct(), keys, "left_anti")


def source_candidates(funnel_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Funnel-sheet lines of ``files`` ready for the per-channel history.

    ``source`` is stripped (NULL becomes 'nan'; case and 'Total' lines kept). For
    each ``(source, file_date)`` only the first file in load order inserts, and all
    of its lines with that key do.
    """
    routed = funnel_rows.filter(sheet_route("sheet_name") == FUNNEL)
    joined = routed.join(files.select("file_id", "file_date", "load_key"), "file_id")
    lines = joined.select(
        "file_id",
        "row_no",
        F.coalesce(strip_unicode("source"), F.lit("nan")).alias("source"),
        "file_date",
        *[F.col(s).cast("long").alias(s) for s in STEPS],
        F.col("conversion_pct").cast("double").alias("conversion_pct"),
        "load_key",
    )
    first = lines.groupBy("source", "file_date").agg(F.min("load_key").alias("_first"))
    return (
        lines.join(first.select("source", "file_date", F.col("_first.file_id").alias("file_id")),
                   ["source", "file_date", "file_id"], "left_semi")
        .select(*SOURCE_HISTORY_COLUMNS)
    )


def rollup(history: DataFrame) -> DataFrame:
    """One row per loan: latest file date, earliest date of each step, maxima of the rest.

    Each column is reduced separately with NULLs ignored; ``booked_status`` is a
    case-sensitive text maximum, so 'BOOKED' beats 'APPROVED'.
    """
    return history.groupBy("loan_id").agg(
        F.max("file_date").alias("file_date"),
        *[F.min(s).alias(s) for s in STEPS],
        F.max("booked_amount").alias("booked_amount"),
        F.max("booked_status").alias("booked_status"),
        F.max("booking_timestamp").alias("booking_timestamp"),
    )


def loan_source(loan_id: Column | str) -> Column:
    """The channel part of a loan key: the text before its first '_'."""
    c = F.col(loan_id) if isinstance(loan_id, str) else loan_id
    return F.substring_index(c, "_", 1)

"""A file-by-file model of the funnel load, used to check the one-pass gate.

It follows the rule literally: files load in order, each line is gated against the
history earlier files built, kept lines are inserted unless their (loan, date) is
already stored from an earlier file.
"""

from __future__ import annotations


def _key_part(value):
    return "nan" if value is None else str(value).strip()


def loan_id(source, customer_id):
    return f"{_key_part(source)}_{_key_part(customer_id)}"


def sequential_load(files, lines, prior=None):
    """Return the set of (file_id, row_no) stored.

    ``files``: list of dicts with file_id, file_date, path, modification_time, in any
    order. ``lines``: dicts with file_id, row_no, source, customer_id, booked_status.
    ``prior``: optional dict loan_id -> (order_key, status) of stored lines.
    """
    order = sorted(files, key=lambda f: (f["file_date"], f["path"], f["modification_time"], f["file_id"]))
    by_file = {}
    for line in lines:
        by_file.setdefault(line["file_id"], []).append(line)
    latest = dict(prior or {})
    stored_keys = set()
    stored = set()
    for pos, f in enumerate(order):
        kept = []
        for line in sorted(by_file.get(f["file_id"], []), key=lambda x: x["row_no"]):
            loan = loan_id(line["source"], line["customer_id"])
            status = line["booked_status"].upper() if line["booked_status"] is not None else None
            if loan in latest:
                s = latest[loan][1]
                if not (s is None or (s == "BOOKED" and status == "APPROVED")):
                    continue
            kept.append((loan, line, status))
        inserted = [(loan, line, status) for loan, line, status in kept
                    if (loan, f["file_date"]) not in stored_keys]
        for loan, line, status in inserted:
            stored.add((line["file_id"], line["row_no"]))
            rank = ((f["file_date"], pos), line["row_no"])
            if loan not in latest or rank > latest[loan][0]:
                latest[loan] = (rank, status)
        for loan, line, _ in inserted:
            stored_keys.add((loan, f["file_date"]))
    return stored

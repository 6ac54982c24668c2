"""Declared columns and types of the funnel workbooks' sheets, bound by header name."""

from __future__ import annotations

from ledgerflow.operators.funnel import STEPS

# Customer-level sheet columns: step flags stay text, so '1.0' and ' Yes ' survive.
CUSTOMER_LINE_COLUMNS = {
    "source": "string", "customer_id": "string", **{s: "string" for s in STEPS},
    "booked_amount": "double", "booked_status": "string", "booking_timestamp": "timestamp_ntz",
    "remarks": "string",
}

# Funnel sheet columns: one count per step and the conversion rate.
FUNNEL_LINE_COLUMNS = {"source": "string", **{s: "bigint" for s in STEPS}, "conversion_pct": "double"}

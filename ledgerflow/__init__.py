"""ledgerflow: Spark jobs that turn recurring spreadsheet drops into account and loan tables.

Three batch jobs share this package:

* the spend snapshot job lays per-account spend metrics from the newest spend
  workbook over every mapped account and keeps a dated history;
* the loan funnel job loads daily funnel workbooks through a booking-status gate,
  keeps insert-only histories and rolls each loan up to the first date of each step;
* the profile export job turns snapshot rows into JSON user profiles and delivers
  them in batches of 1,000 with retries.

``functions`` holds column expressions, ``sources`` readers, ``operators`` the
DataFrame transformations, ``plans`` the jobs and reports, and ``streaming`` the
file-stream forms of the two loading jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""Jobs and reports. Each public function of the form ``f(spark, root)`` reads the
input tables under ``root`` and returns a DataFrame; jobs also write their tables
below the session's shared folder (see ``ledgerflow.sources.storage``)."""

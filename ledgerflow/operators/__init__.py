"""DataFrame transformations behind the jobs: spend, funnel, export, delivery, sinks and reports."""

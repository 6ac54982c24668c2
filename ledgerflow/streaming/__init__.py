"""File-stream forms of the loading jobs: each newly landed drop is loaded once,
with progress kept in a stream checkpoint across restarts."""

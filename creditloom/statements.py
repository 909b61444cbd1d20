"""Equivalent DuckDB SQL statements for the jobs that produce exact results."""

from pathlib import Path

# A streaming job that must produce the same table as a batch job reuses that job's statement.
_EQUIVALENT_JOBS = {"stream_snapshot_upsert": "snapshot_history_merge"}


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements by job name. Each reads the input tables as views and assumes the default settings."""
    statements = {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }
    return dict(
        sorted(
            (
                statements
                | {
                    stream_job: statements[batch_job]
                    for stream_job, batch_job in _EQUIVALENT_JOBS.items()
                }
            ).items()
        )
    )

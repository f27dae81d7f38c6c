"""The scheduled jobs, their backfills, named reports and a command entry."""


class RunFailed(RuntimeError):
    """Raised when a job's input does not allow the run to proceed."""
